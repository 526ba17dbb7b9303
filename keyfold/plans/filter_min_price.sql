-- Purchases with a unit price strictly above 5.00.
SELECT seq, customer_id, price, quantity FROM purchases WHERE price > 5.0
