-- Purchases with the card number replaced by its mask.
SELECT seq, first_name, last_name, customer_id,
       CASE WHEN credit_card_number IS NULL THEN NULL
            WHEN len(string_split(regexp_replace(credit_card_number, '-+$', ''), '-')) < 4 THEN 'xxxx'
            ELSE 'xxxx-xxxx-xxxx-' || string_split(regexp_replace(credit_card_number, '-+$', ''), '-')[4]
       END AS credit_card_number,
       item_purchased, department, employee_id, quantity, price, purchase_date, zip_code, store_id, record_ts
FROM purchases
