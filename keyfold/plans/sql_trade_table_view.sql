-- Latest decoded trade record per symbol by log time, then partition, then offset.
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
    SELECT record_ts, src_partition, src_offset,
           payload->>'$.symbol' AS symbol, payload->>'$.sector' AS sector, payload->>'$.industry' AS industry,
           CAST(payload->>'$.shares' AS BIGINT) AS shares, CAST(payload->>'$.sharePrice' AS DOUBLE) AS share_price,
           payload->>'$.customerId' AS customer_id, payload->>'$.transactionTimestamp' AS transaction_timestamp,
           CAST(payload->>'$.purchase' AS BOOLEAN) AS purchase
    FROM classified WHERE record_class = 'decoded')
SELECT symbol, sector, industry, shares, share_price, customer_id, transaction_timestamp, purchase
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY record_ts DESC, src_partition DESC,
                                   src_offset DESC) AS rn
      FROM decoded WHERE symbol IS NOT NULL)
WHERE rn = 1
