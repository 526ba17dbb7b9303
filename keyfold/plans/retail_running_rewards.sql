-- Per customer, each purchase's points and the running total of points in seq order.
WITH r AS (
    SELECT seq, customer_id, last_name || ',' || first_name AS member, price * quantity AS purchase_total,
           CAST(trunc(price * quantity) AS INTEGER) AS points
    FROM purchases WHERE customer_id IS NOT NULL)
SELECT seq, customer_id, member, purchase_total, points,
       CAST(coalesce(sum(points) OVER (PARTITION BY customer_id ORDER BY seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS total_points
FROM r
