-- Trades per exact sector value.
SELECT sector, count(*) AS trade_count FROM trades WHERE sector IS NOT NULL GROUP BY sector
