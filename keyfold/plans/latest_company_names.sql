-- Latest company name per symbol.
SELECT symbol, company_name, record_ts
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) AS rn
      FROM company_names WHERE symbol IS NOT NULL)
WHERE rn = 1
