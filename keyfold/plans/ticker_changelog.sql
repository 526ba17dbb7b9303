-- Per symbol and 15-second interval of log time, the last update (deletes included).
WITH r AS (
    SELECT symbol, to_timestamp((epoch_us(record_ts) // 15000000) * 15) AS interval_start, seq, price,
           row_number() OVER (PARTITION BY symbol, epoch_us(record_ts) // 15000000 ORDER BY seq DESC) AS rn
    FROM ticker_updates WHERE symbol IS NOT NULL)
SELECT symbol, interval_start, seq, price FROM r WHERE rn = 1
