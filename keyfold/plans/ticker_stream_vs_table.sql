-- Latest ticker price per symbol (a null price deletes), with the number of updates.
WITH r AS (
    SELECT symbol, price, seq,
           row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) AS rn,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM ticker_updates WHERE symbol IS NOT NULL)
SELECT symbol, price, n AS stream_updates, seq AS last_seq
FROM r WHERE rn = 1 AND price IS NOT NULL
