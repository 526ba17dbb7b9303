-- Card masked to its fourth dash-separated group (trailing dashes removed first).
SELECT seq, customer_id,
       CASE WHEN credit_card_number IS NULL THEN NULL
            WHEN len(string_split(regexp_replace(credit_card_number, '-+$', ''), '-')) < 4 THEN 'xxxx'
            ELSE 'xxxx-xxxx-xxxx-' || string_split(regexp_replace(credit_card_number, '-+$', ''), '-')[4]
       END AS masked_card
FROM purchases
