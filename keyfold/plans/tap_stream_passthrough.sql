-- Every trade, unchanged.
SELECT seq, src_partition, record_key, symbol, sector, industry, shares, share_price, customer_id,
       transaction_ts, purchase, record_ts
FROM trades
