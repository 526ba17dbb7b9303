-- Trades that carry a message key.
SELECT seq, record_key, symbol FROM trades WHERE record_key IS NOT NULL
