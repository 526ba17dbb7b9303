-- Purchases handled by till account 000000.
SELECT seq, purchase_date, employee_id, item_purchased FROM purchases WHERE employee_id = '000000'
