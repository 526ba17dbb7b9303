-- Trade counts per (account, symbol, industry) in 20-second windows starting every 5 seconds.
WITH t AS (
    SELECT customer_id, symbol, industry,
           epoch_us(coalesce(transaction_ts, record_ts)) // 5000000 - unnest([0, 1, 2, 3]) AS s
    FROM trades WHERE customer_id IS NOT NULL AND symbol IS NOT NULL)
SELECT customer_id, symbol, industry, to_timestamp(s * 5) AS window_start,
       to_timestamp(s * 5 + 20) AS window_end, count(*) AS trade_count
FROM t GROUP BY customer_id, symbol, industry, s
