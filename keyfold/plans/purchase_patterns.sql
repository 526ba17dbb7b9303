-- Pattern record per purchase: place, item, time and amount.
SELECT seq, zip_code, item_purchased AS item, purchase_date AS date, price * quantity AS amount
FROM purchases
