-- 20-second trade sessions with company and account holder names from the latest lookups.
WITH t AS (
    SELECT customer_id, symbol, industry, coalesce(transaction_ts, record_ts) AS t
    FROM trades WHERE customer_id IS NOT NULL AND symbol IS NOT NULL),
g AS (
    SELECT *, CASE WHEN lag(t) OVER w IS NULL
                     OR epoch_us(t) - epoch_us(lag(t) OVER w) > 20000000 THEN 1 ELSE 0 END AS new_session
    FROM t WINDOW w AS (PARTITION BY customer_id, symbol, industry ORDER BY t)),
s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY customer_id, symbol, industry ORDER BY t
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM g),
sessions AS (
    SELECT customer_id, symbol, industry, min(t) AS session_start, max(t) AS session_end,
           count(*) AS trade_count
    FROM s GROUP BY customer_id, symbol, industry, sid),
companies AS (
    SELECT symbol, company_name FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) AS rn FROM company_names)
    WHERE rn = 1),
customers AS (
    SELECT customer_id, customer_name FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) AS rn FROM customer_names)
    WHERE rn = 1)
SELECT x.customer_id, x.symbol, x.industry, x.session_start, x.session_end, x.trade_count,
       co.company_name, cu.customer_name
FROM sessions x
LEFT JOIN companies co ON co.symbol = x.symbol
LEFT JOIN customers cu ON cu.customer_id = x.customer_id
