-- 20-second trade sessions with the industry's latest headline at the session's end.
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
    FROM g),
sessions AS (
    SELECT customer_id, symbol, industry, min(t) AS session_start, max(t) AS session_end,
           count(*) AS trade_count
    FROM s GROUP BY customer_id, symbol, industry, sid),
candidates AS (
    SELECT x.customer_id, x.symbol, x.industry, x.session_start, n.headline,
           row_number() OVER (PARTITION BY x.customer_id, x.symbol, x.industry, x.session_start
                              ORDER BY n.news_ts DESC, n.seq DESC) AS rn
    FROM sessions x JOIN industry_news n ON n.industry = x.industry AND n.news_ts <= x.session_end)
SELECT x.customer_id, x.symbol, x.industry, x.session_start, x.session_end, x.trade_count, c.headline,
       CAST(x.trade_count AS VARCHAR) || ' shares purchased ' || x.symbol || ' related news ['
           || coalesce(c.headline, 'null') || ']' AS message
FROM sessions x
LEFT JOIN candidates c
  ON c.rn = 1 AND c.customer_id = x.customer_id AND c.symbol = x.symbol
 AND c.industry IS NOT DISTINCT FROM x.industry AND c.session_start = x.session_start
