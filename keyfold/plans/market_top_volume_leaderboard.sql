-- Per industry, the top-five symbols by shares rendered as '1)SYM:12,345 2)...'.
WITH first_row AS (
    SELECT symbol, industry
    FROM (SELECT symbol, industry, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS rn
          FROM trades WHERE symbol IS NOT NULL)
    WHERE rn = 1),
totals AS (
    SELECT symbol, CAST(sum(shares) AS BIGINT) AS shares
    FROM trades WHERE symbol IS NOT NULL GROUP BY symbol),
ranked AS (
    SELECT f.industry, t.symbol, t.shares,
           row_number() OVER (PARTITION BY f.industry ORDER BY t.shares DESC NULLS LAST, t.symbol) AS rnk
    FROM totals t JOIN first_row f USING (symbol)
    WHERE f.industry IS NOT NULL)
SELECT industry,
       string_agg(CAST(rnk AS VARCHAR) || ')' || symbol || ':' || format('{:,}', shares) || ' ', ''
                  ORDER BY rnk) AS leaderboard
FROM ranked WHERE rnk <= 5
GROUP BY industry
