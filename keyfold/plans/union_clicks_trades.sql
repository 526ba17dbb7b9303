-- Clicks and trades as one stream tagged by source.
SELECT 'click' AS source, seq, symbol, click_ts AS event_ts, link,
       CAST(NULL AS INTEGER) AS shares, CAST(NULL AS DOUBLE) AS share_price
FROM click_events
UNION ALL
SELECT 'trade', seq, symbol, transaction_ts, NULL, shares, share_price FROM trades
