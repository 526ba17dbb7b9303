-- Per symbol and 15-second tick of log time, the clicks and trades that arrived in it, by seq.
WITH c AS (
    SELECT symbol, (epoch_us(record_ts) // 15000000 + 1) * 15 AS tick,
           list({'seq': seq, 'link': link, 'click_ts': click_ts} ORDER BY seq) AS clicks
    FROM click_events WHERE symbol IS NOT NULL GROUP BY symbol, tick),
t AS (
    SELECT symbol, (epoch_us(record_ts) // 15000000 + 1) * 15 AS tick,
           list({'seq': seq, 'customer_id': customer_id, 'shares': shares, 'share_price': share_price,
                 'transaction_ts': transaction_ts, 'purchase': purchase} ORDER BY seq) AS trades
    FROM trades WHERE symbol IS NOT NULL GROUP BY symbol, tick)
SELECT coalesce(c.symbol, t.symbol) AS symbol, to_timestamp(coalesce(c.tick, t.tick)) AS emit_ts,
       coalesce(c.clicks, []) AS clicks, coalesce(t.trades, []) AS trades
FROM c FULL JOIN t ON c.symbol = t.symbol AND c.tick = t.tick
