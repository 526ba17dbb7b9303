-- Decoded trade records, both time encodings brought to one timestamp.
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
    FROM records WHERE topic = 'mkt.trades')
SELECT src_partition, src_offset, record_key,
       payload->>'$.symbol' AS symbol, payload->>'$.sector' AS sector, payload->>'$.industry' AS industry,
       coalesce(CAST(payload->>'$.shares' AS INTEGER), 0) AS shares,
       coalesce(CAST(payload->>'$.sharePrice' AS DOUBLE), 0.0) AS share_price,
       payload->>'$.customerId' AS customer_id,
       coalesce(try_strptime(payload->>'$.transactionTimestamp', '%b %-d, %Y %-I:%M:%S %p') AT TIME ZONE 'UTC',
                try_strptime(payload->>'$.transactionTimestamp', '%Y-%m-%dT%H:%M:%S.%g%z')) AS transaction_ts,
       coalesce(CAST(payload->>'$.purchase' AS BOOLEAN), false) AS purchase
FROM classified WHERE record_class = 'decoded'
