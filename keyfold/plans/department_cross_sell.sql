-- Departments that customers combine within twenty minutes.
WITH p AS (
    SELECT DISTINCT customer_id, lower(trim(department)) AS department, epoch_us(purchase_date) AS t FROM purchases
    WHERE customer_id IS NOT NULL AND department IS NOT NULL AND purchase_date IS NOT NULL),
n AS (SELECT department, count(DISTINCT customer_id) AS customers FROM p GROUP BY department),
pairs AS (
    SELECT a.department AS department_a, b.department AS department_b, count(DISTINCT a.customer_id) AS customers_both
    FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.department < b.department AND abs(a.t - b.t) <= 1200000000
    GROUP BY ALL)
SELECT department_a, department_b, customers_both, x.customers AS customers_a, y.customers AS customers_b,
       customers_both * (SELECT count(DISTINCT customer_id) FROM p) / (x.customers * y.customers) AS lift
FROM pairs JOIN n x ON x.department = department_a JOIN n y ON y.department = department_b
