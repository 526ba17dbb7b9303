-- Windows of the latest keyed arrival's key that start within the last 30 s of the feed.
WITH sums AS (
    SELECT record_key AS symbol, to_timestamp((epoch_us(record_ts) // 10000000) * 10) AS window_start,
           CAST(coalesce(sum(shares), 0) AS BIGINT) AS total_shares
    FROM trades WHERE record_key IS NOT NULL
    GROUP BY record_key, epoch_us(record_ts) // 10000000),
pick AS (
    SELECT record_key FROM trades WHERE record_key IS NOT NULL
    ORDER BY record_ts DESC, seq DESC LIMIT 1),
bounds AS (SELECT max(record_ts) AS hi FROM trades)
SELECT symbol, window_start, total_shares
FROM sums
WHERE symbol = (SELECT record_key FROM pick)
  AND epoch_us(window_start) BETWEEN (SELECT epoch_us(hi) - 30000000 FROM bounds)
                                 AND (SELECT epoch_us(hi) FROM bounds)
