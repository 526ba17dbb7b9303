-- Shares per message key in 10-second windows of log time.
WITH t AS (
    SELECT record_key, shares, epoch_us(record_ts) // 10000000 AS w
    FROM trades WHERE record_key IS NOT NULL)
SELECT record_key AS symbol, to_timestamp(w * 10) AS window_start, to_timestamp(w * 10 + 10) AS window_end,
       CAST(coalesce(sum(shares), 0) AS BIGINT) AS total_shares
FROM t GROUP BY record_key, w
