-- One-minute price bars per symbol on event time, redeliveries counted once.
WITH t AS (
    SELECT symbol, share_price, shares, seq, coalesce(transaction_ts, record_ts) AS t FROM trades
    WHERE symbol IS NOT NULL AND share_price IS NOT NULL AND shares IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY src_partition, record_key, symbol, sector, industry, shares, share_price,
                                            customer_id, transaction_ts, purchase ORDER BY seq) = 1)
SELECT symbol, date_trunc('minute', t) AS minute_start, first(share_price ORDER BY t, seq) AS open,
       max(share_price) AS high, min(share_price) AS low, last(share_price ORDER BY t, seq) AS close,
       CAST(sum(shares) AS BIGINT) AS volume, count(*) AS trade_count,
       sum(share_price * shares) / nullif(sum(shares), 0) AS vwap
FROM t GROUP BY symbol, minute_start
