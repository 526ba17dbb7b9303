-- Reward record per purchase: member 'last,first', total and whole points.
SELECT seq, customer_id, last_name || ',' || first_name AS member, price * quantity AS purchase_total,
       CAST(trunc(price * quantity) AS INTEGER) AS points
FROM purchases
