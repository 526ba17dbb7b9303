-- Event time as epoch milliseconds and as New York wall-clock text.
SELECT seq,
       CAST(floor(epoch_us(coalesce(transaction_ts, record_ts)) / 1000) AS BIGINT) AS epoch_ms,
       strftime(timezone('America/New_York', coalesce(transaction_ts, record_ts)), '%Y-%m-%d %H:%M:%S') AS local_time
FROM trades
