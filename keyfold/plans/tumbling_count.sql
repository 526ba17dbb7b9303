-- Trade counts per (account, symbol, industry) in 20-second windows of event time.
WITH t AS (
    SELECT customer_id, symbol, industry,
           epoch_us(coalesce(transaction_ts, record_ts)) // 20000000 AS w
    FROM trades WHERE customer_id IS NOT NULL AND symbol IS NOT NULL)
SELECT customer_id, symbol, industry, to_timestamp(w * 20) AS window_start,
       to_timestamp(w * 20 + 20) AS window_end, count(*) AS trade_count
FROM t GROUP BY customer_id, symbol, industry, w
