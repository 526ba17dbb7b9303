-- Total shares per symbol over the whole operational trades table.
SELECT smbl AS symbol, CAST(sum(shrs) AS BIGINT) AS total_shares FROM trade_rows GROUP BY smbl
