-- Latest account holder name per account; a null latest name deletes the account.
SELECT customer_id, customer_name, seq, record_ts
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) AS rn
      FROM customer_names WHERE customer_id IS NOT NULL)
WHERE rn = 1 AND customer_name IS NOT NULL
