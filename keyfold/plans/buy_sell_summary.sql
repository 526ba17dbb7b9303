-- Per symbol: plain sum of prices, shares bought (flag true) and sold (false or null).
SELECT symbol, sum(share_price) AS amount,
       CAST(coalesce(sum(CASE WHEN purchase THEN shares END), 0) AS BIGINT) AS shares_bought,
       CAST(coalesce(sum(CASE WHEN NOT coalesce(purchase, false) THEN shares END), 0) AS BIGINT) AS shares_sold
FROM trades WHERE symbol IS NOT NULL
GROUP BY symbol
