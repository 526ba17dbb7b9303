-- Sessions of the most active account, with New York local start and end times.
WITH pick AS (
    SELECT customer_id FROM trades WHERE customer_id IS NOT NULL
    GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1),
g AS (
    SELECT *, CASE WHEN lag(record_ts) OVER w IS NULL
                     OR epoch_us(record_ts) - epoch_us(lag(record_ts) OVER w) > 3600000000
                   THEN 1 ELSE 0 END AS new_session
    FROM trades WHERE customer_id = (SELECT customer_id FROM pick)
    WINDOW w AS (ORDER BY record_ts)),
s AS (
    SELECT *, sum(new_session) OVER (ORDER BY record_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM g),
agg AS (
    SELECT min(record_ts) AS session_start, max(record_ts) AS session_end,
           CAST(sum(shares) AS BIGINT) AS total_shares,
           sum(CASE WHEN shares IS NOT NULL AND share_price IS NOT NULL THEN share_price * shares END) AS total_price
    FROM s GROUP BY sid)
SELECT session_start, session_end,
       strftime(timezone('America/New_York', session_start), '%H:%M:%S') AS local_start,
       strftime(timezone('America/New_York', session_end), '%H:%M:%S') AS local_end,
       total_shares, total_price,
       CASE WHEN total_shares <> 0 THEN total_price / total_shares END AS average_price
FROM agg
