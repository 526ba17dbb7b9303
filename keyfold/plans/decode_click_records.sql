-- Decoded click records; the seconds-and-nanos object becomes a timestamp.
WITH records AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, src_partition, src_offset) AS rn
                   FROM topic_records WHERE topic = 'mkt.clicks')
    WHERE rn = 1),
classified AS (
    SELECT *, CASE WHEN payload IS NULL THEN 'delete'
                   WHEN NOT coalesce(json_valid(payload), false) THEN 'reject'
                   WHEN json_type(payload) <> 'OBJECT' THEN 'reject'
                   WHEN coalesce(json_type(payload, '$.symbol') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(payload, '$.link') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(payload, '$.timestamp') IN ('OBJECT', 'NULL'), true)
              AND coalesce(json_type(payload, '$.timestamp.seconds') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
              AND coalesce(json_type(payload, '$.timestamp.nanos') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                   THEN 'decoded' ELSE 'reject' END AS record_class
    FROM records WHERE topic = 'mkt.clicks')
SELECT src_partition, src_offset, record_key, payload->>'$.symbol' AS symbol, payload->>'$.link' AS link,
       CASE WHEN json_type(payload, '$.timestamp') = 'OBJECT' THEN
           make_timestamp(coalesce(CAST(payload->>'$.timestamp.seconds' AS BIGINT), 0) * 1000000
                          + coalesce(CAST(payload->>'$.timestamp.nanos' AS BIGINT), 0) // 1000) AT TIME ZONE 'UTC'
       END AS click_ts
FROM classified WHERE record_class = 'decoded'
