-- Per symbol: the first trade's fields with the summed shares.
WITH firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS rn
                   FROM trades WHERE symbol IS NOT NULL) WHERE rn = 1),
totals AS (
    SELECT symbol, CAST(sum(shares) AS BIGINT) AS shares FROM trades WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT f.symbol, f.seq AS first_seq, f.sector, f.industry, t.shares, f.share_price, f.customer_id,
       f.transaction_ts, f.purchase
FROM firsts f JOIN totals t USING (symbol)
