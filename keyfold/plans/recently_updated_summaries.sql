-- Buy/sell summaries of symbols whose last trade was taken in within one hour before the last intake.
WITH s AS (
    SELECT symbol, sum(share_price) AS amount,
           CAST(coalesce(sum(CASE WHEN purchase THEN shares END), 0) AS BIGINT) AS shares_bought,
           CAST(coalesce(sum(CASE WHEN NOT coalesce(purchase, false) THEN shares END), 0) AS BIGINT) AS shares_sold,
           max(ingest_ts) AS last_update
    FROM trade_intake WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT * FROM s
WHERE epoch_us(last_update) >= (SELECT epoch_us(max(ingest_ts)) FROM trade_intake) - 3600000000
