-- Each trade with the latest company name of its symbol and account holder name of its account.
WITH companies AS (
    SELECT symbol, company_name FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) AS rn FROM company_names)
    WHERE rn = 1),
customers AS (
    SELECT customer_id, customer_name FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) AS rn FROM customer_names)
    WHERE rn = 1)
SELECT t.seq, t.symbol, t.customer_id, co.company_name, cu.customer_name
FROM trades t
LEFT JOIN companies co ON co.symbol = t.symbol
LEFT JOIN customers cu ON cu.customer_id = t.customer_id
