-- Correlated coffee and electronics pairs, plus purchases of either kind with no partner.
WITH c AS (SELECT * FROM purchases WHERE lower(department) = 'coffee'
             AND customer_id IS NOT NULL AND purchase_date IS NOT NULL),
e AS (SELECT * FROM purchases WHERE lower(department) = 'electronics'
        AND customer_id IS NOT NULL AND purchase_date IS NOT NULL),
pairs AS (
    SELECT c.seq AS cs, e.seq AS es FROM c JOIN e ON c.customer_id = e.customer_id
     AND abs(epoch_us(e.purchase_date) - epoch_us(c.purchase_date)) <= 1200000000),
rows_ AS (
    SELECT cs, es FROM pairs
    UNION ALL SELECT seq, NULL FROM c WHERE seq NOT IN (SELECT cs FROM pairs)
    UNION ALL SELECT NULL, seq FROM e WHERE seq NOT IN (SELECT es FROM pairs))
SELECT c.seq AS coffee_seq, e.seq AS electronics_seq, coalesce(c.customer_id, e.customer_id) AS customer_id,
       list_filter([c.item_purchased, e.item_purchased], lambda x: x IS NOT NULL) AS items_purchased,
       coalesce(c.price, 0) + coalesce(e.price, 0) AS total_amount,
       c.purchase_date AS first_purchase_time, e.purchase_date AS second_purchase_time
FROM rows_ r LEFT JOIN c ON c.seq = r.cs LEFT JOIN e ON e.seq = r.es
