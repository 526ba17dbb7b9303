-- Sales per store, day and department, redeliveries counted once.
WITH p AS (
    SELECT store_id, CAST(coalesce(purchase_date, record_ts) AS DATE) AS day, lower(trim(department)) AS department,
           customer_id, coalesce(price * quantity, 0) AS revenue
    FROM purchases
    QUALIFY row_number() OVER (PARTITION BY first_name, last_name, customer_id, credit_card_number, item_purchased,
        purchases.department, employee_id, quantity, price, purchase_date, zip_code, store_id ORDER BY seq) = 1),
d AS (
    SELECT store_id, day, department, count(*) AS purchase_count, count(DISTINCT customer_id) AS customer_count,
           sum(revenue) AS revenue
    FROM p GROUP BY ALL)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY store_id, day), 0) AS revenue_share FROM d
