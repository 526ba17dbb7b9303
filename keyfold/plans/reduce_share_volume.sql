-- Shares per symbol with the industry of the symbol's first trade.
WITH first_row AS (
    SELECT symbol, industry
    FROM (SELECT symbol, industry, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS rn
          FROM trades WHERE symbol IS NOT NULL)
    WHERE rn = 1)
SELECT t.symbol, f.industry, CAST(sum(t.shares) AS BIGINT) AS shares
FROM trades t JOIN first_row f USING (symbol)
GROUP BY t.symbol, f.industry
