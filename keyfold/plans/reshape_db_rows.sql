-- Database trade rows as keyed trade records with ISO text time in UTC.
SELECT txn_id, smbl AS key, smbl AS symbol, sctr AS sector, indsty AS industry, shrs AS shares,
       shrprc AS share_price, cstmrid AS customer_id,
       strftime(txnts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || '+0000' AS transaction_timestamp,
       false AS purchase
FROM trade_rows
