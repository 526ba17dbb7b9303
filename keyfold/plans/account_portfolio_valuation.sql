-- Holdings per account and symbol at the latest ticker price.
WITH t AS (
    SELECT DISTINCT * EXCLUDE (seq, record_ts) FROM trades
    WHERE customer_id IS NOT NULL AND symbol IS NOT NULL AND shares IS NOT NULL AND share_price IS NOT NULL),
held AS (
    SELECT customer_id, symbol, CAST(sum(CASE WHEN purchase THEN shares ELSE -shares END) AS BIGINT) AS shares_held,
           sum(CASE WHEN purchase THEN share_price * shares ELSE -share_price * shares END) AS net_cost
    FROM t GROUP BY ALL),
p AS (SELECT symbol, price FROM ticker_updates QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) = 1),
c AS (SELECT customer_id, customer_name FROM customer_names
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1)
SELECT held.customer_id, held.symbol, customer_name, shares_held, net_cost, price AS latest_price,
       shares_held * price AS market_value, shares_held * price - net_cost AS gain
FROM held LEFT JOIN p ON p.symbol = held.symbol LEFT JOIN c ON c.customer_id = held.customer_id
