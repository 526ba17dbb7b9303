-- Per-symbol totals regrouped under each symbol's first industry.
WITH first_row AS (
    SELECT symbol, industry
    FROM (SELECT symbol, industry, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS rn
          FROM trades WHERE symbol IS NOT NULL)
    WHERE rn = 1),
totals AS (
    SELECT symbol, sum(shares) AS shares FROM trades WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT f.industry, count(*) AS symbol_count, CAST(sum(t.shares) AS BIGINT) AS total_shares
FROM totals t JOIN first_row f USING (symbol)
WHERE f.industry IS NOT NULL
GROUP BY f.industry
