-- Trade counts per (account, symbol, industry) session: a gap over 20 s on event time starts a session.
WITH t AS (
    SELECT customer_id, symbol, industry, coalesce(transaction_ts, record_ts) AS t
    FROM trades WHERE customer_id IS NOT NULL AND symbol IS NOT NULL),
g AS (
    SELECT *, CASE WHEN lag(t) OVER w IS NULL
                     OR epoch_us(t) - epoch_us(lag(t) OVER w) > 20000000 THEN 1 ELSE 0 END AS new_session
    FROM t WINDOW w AS (PARTITION BY customer_id, symbol, industry ORDER BY t)),
s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY customer_id, symbol, industry ORDER BY t
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM g)
SELECT customer_id, symbol, industry, min(t) AS session_start, max(t) AS session_end,
       count(*) AS trade_count
FROM s GROUP BY customer_id, symbol, industry, sid
