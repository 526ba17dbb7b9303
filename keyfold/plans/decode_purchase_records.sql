-- Decoded purchase records: camelCase JSON to typed columns; deletes and rejects give no row.
WITH records AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, src_partition, src_offset) AS rn
                   FROM topic_records WHERE topic = 'shop.purchases')
    WHERE rn = 1),
classified AS (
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
    FROM records WHERE topic = 'shop.purchases')
SELECT src_partition, src_offset,
       payload->>'$.firstName' AS first_name, payload->>'$.lastName' AS last_name,
       payload->>'$.customerId' AS customer_id, payload->>'$.creditCardNumber' AS credit_card_number,
       payload->>'$.itemPurchased' AS item_purchased, payload->>'$.department' AS department,
       payload->>'$.employeeId' AS employee_id,
       coalesce(CAST(payload->>'$.quantity' AS INTEGER), 0) AS quantity,
       coalesce(CAST(payload->>'$.price' AS DOUBLE), 0.0) AS price,
       try_strptime(payload->>'$.purchaseDate', '%b %-d, %Y %-I:%M:%S %p') AT TIME ZONE 'UTC' AS purchase_date,
       payload->>'$.zipCode' AS zip_code, payload->>'$.storeId' AS store_id
FROM classified WHERE record_class = 'decoded'
