-- Percent difference of each trade's price and volume from the mean of the symbol's previous 20 trades.
WITH s AS (
    SELECT seq, symbol, share_price, shares, row_number() OVER w AS n,
           avg(share_price) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS pp,
           avg(shares) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS pv
    FROM trades
    WHERE symbol IS NOT NULL AND share_price IS NOT NULL AND shares IS NOT NULL
    WINDOW w AS (PARTITION BY symbol ORDER BY seq))
SELECT seq, symbol, n AS trade_number,
       CASE WHEN n <= 20 THEN 0.0 WHEN pp = 0 THEN NULL ELSE (share_price / pp - 1) * 100 END AS price_differential,
       CASE WHEN n <= 20 THEN 0.0 WHEN pv = 0 THEN NULL ELSE (shares / pv - 1) * 100 END AS share_differential
FROM s
