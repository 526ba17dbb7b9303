-- Each trade with its industry's latest headline at the trade's event time.
WITH t AS (SELECT seq, industry, coalesce(transaction_ts, record_ts) AS event_time FROM trades),
c AS (
    SELECT t.seq, n.headline,
           row_number() OVER (PARTITION BY t.seq ORDER BY n.news_ts DESC, n.seq DESC) AS rn
    FROM t JOIN industry_news n ON n.industry = t.industry AND n.news_ts <= t.event_time)
SELECT t.seq, t.industry, t.event_time, c.headline
FROM t LEFT JOIN c ON c.seq = t.seq AND c.rn = 1
