-- Shares per symbol in 10-second windows of log time over the declared trade stream.
WITH records AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, src_partition, src_offset) AS rn
                   FROM topic_records WHERE topic = 'mkt.trades')
    WHERE rn = 1),
classified AS (
    SELECT *, CASE WHEN payload IS NULL THEN 'delete'
                   WHEN NOT coalesce(json_valid(payload), false) THEN 'reject'
                   WHEN json_type(payload) <> 'OBJECT' THEN 'reject'
                   WHEN coalesce(json_type(payload, '$.symbol') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(payload, '$.sector') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(payload, '$.industry') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(payload, '$.shares') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
              AND coalesce(json_type(payload, '$.sharePrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
              AND coalesce(json_type(payload, '$.customerId') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(payload, '$.transactionTimestamp') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(payload, '$.purchase') IN ('BOOLEAN', 'NULL'), true)
                   THEN 'decoded' ELSE 'reject' END AS record_class
    FROM records WHERE topic = 'mkt.trades'),
decoded AS (
    SELECT payload->>'$.symbol' AS symbol, CAST(payload->>'$.shares' AS BIGINT) AS shares,
           epoch_us(record_ts) // 10000000 AS w
    FROM classified WHERE record_class = 'decoded')
SELECT symbol, to_timestamp(w * 10) AS window_start, to_timestamp(w * 10 + 10) AS window_end,
       CAST(sum(shares) AS BIGINT) AS total_shares
FROM decoded WHERE symbol IS NOT NULL GROUP BY symbol, w
