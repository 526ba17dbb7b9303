-- Coffee and electronics purchases of one customer at most 20 minutes apart, as correlated records.
WITH c AS (SELECT * FROM purchases WHERE lower(department) = 'coffee'
             AND customer_id IS NOT NULL AND purchase_date IS NOT NULL),
e AS (SELECT * FROM purchases WHERE lower(department) = 'electronics'
        AND customer_id IS NOT NULL AND purchase_date IS NOT NULL)
SELECT c.seq AS coffee_seq, e.seq AS electronics_seq, c.customer_id,
       list_filter([c.item_purchased, e.item_purchased], lambda x: x IS NOT NULL) AS items_purchased,
       coalesce(c.price, 0) + coalesce(e.price, 0) AS total_amount,
       c.purchase_date AS first_purchase_time, e.purchase_date AS second_purchase_time
FROM c JOIN e ON c.customer_id = e.customer_id
 AND abs(epoch_us(e.purchase_date) - epoch_us(c.purchase_date)) <= 1200000000
