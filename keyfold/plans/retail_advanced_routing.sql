-- Masked card, epoch-ms key for purchases above 5.00, department route and audit flag.
SELECT seq, customer_id,
       CASE WHEN credit_card_number IS NULL THEN NULL
            WHEN len(string_split(regexp_replace(credit_card_number, '-+$', ''), '-')) < 4 THEN 'xxxx'
            ELSE 'xxxx-xxxx-xxxx-' || string_split(regexp_replace(credit_card_number, '-+$', ''), '-')[4]
       END AS masked_card,
       CASE WHEN price > 5.0 THEN CAST(floor(epoch_us(purchase_date) / 1000) AS BIGINT) END AS purchase_key_ms,
       CASE WHEN lower(department) = 'coffee' THEN 'coffee'
            WHEN lower(department) = 'electronics' THEN 'electronics' END AS route,
       coalesce(employee_id = '000000', false) AS audited
FROM purchases
