-- Per-account sessions on log time with a 60-minute gap: shares, value and average price.
WITH g AS (
    SELECT *, CASE WHEN lag(record_ts) OVER w IS NULL
                     OR epoch_us(record_ts) - epoch_us(lag(record_ts) OVER w) > 3600000000
                   THEN 1 ELSE 0 END AS new_session
    FROM trades WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY record_ts)),
s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY customer_id ORDER BY record_ts
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM g),
agg AS (
    SELECT customer_id, min(record_ts) AS session_start, max(record_ts) AS session_end,
           CAST(sum(shares) AS BIGINT) AS total_shares,
           sum(CASE WHEN shares IS NOT NULL AND share_price IS NOT NULL THEN share_price * shares END) AS total_price
    FROM s GROUP BY customer_id, sid)
SELECT customer_id, session_start, session_end, total_shares, total_price,
       CASE WHEN total_shares <> 0 THEN total_price / total_shares END AS average_price
FROM agg
