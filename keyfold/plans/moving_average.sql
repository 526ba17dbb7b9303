-- Mean price and volume of each symbol's last 20 trades (null before trade 20).
WITH s AS (
    SELECT seq, symbol, row_number() OVER w AS n,
           avg(share_price) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ap,
           avg(shares) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS av
    FROM trades
    WHERE symbol IS NOT NULL AND share_price IS NOT NULL AND shares IS NOT NULL
    WINDOW w AS (PARTITION BY symbol ORDER BY seq))
SELECT seq, symbol, n AS trade_number,
       CASE WHEN n >= 20 THEN ap END AS average_price,
       CASE WHEN n >= 20 THEN av END AS average_volume
FROM s
