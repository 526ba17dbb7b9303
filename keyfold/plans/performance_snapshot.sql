-- Per symbol, the moving statistics of its latest trade.
WITH s AS (
    SELECT seq, symbol, share_price, shares, record_ts, row_number() OVER w AS n,
           count(*) OVER (PARTITION BY symbol) AS trade_count,
           avg(share_price) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ap,
           avg(shares) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS av,
           avg(share_price) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS pp,
           avg(shares) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS pv,
           row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) AS last_first
    FROM trades
    WHERE symbol IS NOT NULL AND share_price IS NOT NULL AND shares IS NOT NULL
    WINDOW w AS (PARTITION BY symbol ORDER BY seq))
SELECT symbol, share_price AS current_price, shares AS current_volume,
       CASE WHEN n >= 20 THEN ap END AS average_price,
       CASE WHEN n >= 20 THEN av END AS average_volume,
       CASE WHEN n <= 20 THEN 0.0 WHEN pp = 0 THEN NULL ELSE (share_price / pp - 1) * 100 END AS price_differential,
       CASE WHEN n <= 20 THEN 0.0 WHEN pv = 0 THEN NULL ELSE (shares / pv - 1) * 100 END AS share_differential,
       trade_count, record_ts AS last_update
FROM s WHERE last_first = 1
