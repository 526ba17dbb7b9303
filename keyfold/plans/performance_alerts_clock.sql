-- Alerts on 10-second ticks of the intake clock; a symbol repeats while its latest trade reaches the threshold.
WITH s AS (
    SELECT seq, symbol, share_price, shares, ingest_ts, row_number() OVER w AS n,
           avg(share_price) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ap,
           avg(shares) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS av,
           avg(share_price) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS pp,
           avg(shares) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS pv
    FROM trade_intake
    WHERE symbol IS NOT NULL AND share_price IS NOT NULL AND shares IS NOT NULL
    WINDOW w AS (PARTITION BY symbol ORDER BY ingest_ts, seq)),
stats AS (
    SELECT seq, symbol, share_price, shares, ingest_ts, (epoch_us(ingest_ts) // 10000000 + 1) * 10000000 AS tick,
           CASE WHEN n >= 20 THEN ap END AS average_price,
           CASE WHEN n >= 20 THEN av END AS average_volume,
           CASE WHEN n <= 20 THEN 0.0 WHEN pp = 0 THEN NULL ELSE (share_price / pp - 1) * 100 END AS price_differential,
           CASE WHEN n <= 20 THEN 0.0 WHEN pv = 0 THEN NULL ELSE (shares / pv - 1) * 100 END AS share_differential
    FROM s),
arrived AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, tick ORDER BY ingest_ts DESC, seq DESC) AS rn FROM stats)
    WHERE rn = 1),
state AS (
    SELECT a.symbol, a.tick, lead(a.tick) OVER (PARTITION BY a.symbol ORDER BY a.tick) AS next_tick,
           a.seq AS state_seq
    FROM arrived a),
last_tick AS (SELECT (max(epoch_us(ingest_ts)) // 10000000 + 1) * 10000000 AS t FROM trade_intake),
alerting AS (
    SELECT st.symbol, st.tick, coalesce(st.next_tick - 10000000, (SELECT t FROM last_tick)) AS until_tick,
           x.seq, x.share_price, x.shares, x.price_differential, x.share_differential,
           x.average_price, x.average_volume
    FROM state st JOIN stats x ON x.seq = st.state_seq
    WHERE x.price_differential >= 0.02 OR x.share_differential >= 0.02)
SELECT symbol, make_timestamp(tick_us) AT TIME ZONE 'UTC' AS tick_ts, seq AS last_seq,
       share_price AS current_price, shares AS current_volume, price_differential, share_differential,
       average_price, average_volume
FROM (SELECT *, unnest(range(tick, until_tick + 1, 10000000)) AS tick_us FROM alerting)
