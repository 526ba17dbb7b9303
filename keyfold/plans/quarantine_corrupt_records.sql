-- Records of the JSON topics that cannot be decoded, raw payload kept.
WITH records AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, src_partition, src_offset) AS rn
                   FROM topic_records WHERE topic = 'shop.purchases' OR topic = 'mkt.trades' OR topic = 'mkt.clicks')
    WHERE rn = 1),
cp AS (
    SELECT *, CASE WHEN payload IS NULL THEN 'delete'
                   WHEN NOT coalesce(json_valid(payload), false) THEN 'reject'
                   WHEN json_type(payload) <> 'OBJECT' THEN 'reject'
                   WHEN coalesce(json_type(payload, '$.firstName') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(payload, '$.lastName') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(payload, '$.customerId') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(payload, '$.creditCardNumber') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(payload, '$.itemPurchased') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(payload, '$.department') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(payload, '$.employeeId') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(payload, '$.quantity') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
              AND coalesce(json_type(payload, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
              AND coalesce(json_type(payload, '$.purchaseDate') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(payload, '$.zipCode') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(payload, '$.storeId') IN ('VARCHAR', 'NULL'), true)
                   THEN 'decoded' ELSE 'reject' END AS record_class
    FROM records WHERE topic = 'shop.purchases'),
ct AS (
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
cc AS (
    SELECT *, CASE WHEN payload IS NULL THEN 'delete'
                   WHEN NOT coalesce(json_valid(payload), false) THEN 'reject'
                   WHEN json_type(payload) <> 'OBJECT' THEN 'reject'
                   WHEN coalesce(json_type(payload, '$.symbol') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(payload, '$.link') IN ('VARCHAR', 'NULL'), true)
              AND coalesce(json_type(payload, '$.timestamp') IN ('OBJECT', 'NULL'), true)
              AND coalesce(json_type(payload, '$.timestamp.seconds') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
              AND coalesce(json_type(payload, '$.timestamp.nanos') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                   THEN 'decoded' ELSE 'reject' END AS record_class
    FROM records WHERE topic = 'mkt.clicks'),
classified AS (SELECT * FROM cp UNION ALL SELECT * FROM ct UNION ALL SELECT * FROM cc)
SELECT topic, src_partition, src_offset, payload, record_ts FROM classified WHERE record_class = 'reject'
