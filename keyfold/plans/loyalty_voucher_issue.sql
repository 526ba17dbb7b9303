-- A voucher for each thousand of running reward points.
WITH r AS (
    SELECT customer_id, seq, record_ts,
           CAST(sum(coalesce(trunc(price * quantity), 0)) OVER (PARTITION BY customer_id ORDER BY seq) AS BIGINT) AS total_points
    FROM purchases WHERE customer_id IS NOT NULL),
k AS (SELECT *, unnest(range(1, total_points // 1000 + 1)) AS voucher_number FROM r)
SELECT customer_id, voucher_number, seq, record_ts, total_points FROM k
QUALIFY row_number() OVER (PARTITION BY customer_id, voucher_number ORDER BY seq) = 1
