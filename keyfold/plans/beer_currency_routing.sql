-- Beer sales routed and converted to dollars; an invalid log time takes the partition's previous valid one.
SELECT seq,
       CASE WHEN currency = 'DOLLARS' THEN 'domestic' ELSE 'international' END AS route,
       CASE WHEN currency IN ('EURO', 'POUNDS') THEN 'DOLLARS' ELSE currency END AS currency,
       CASE WHEN currency = 'DOLLARS' THEN total_sale
            WHEN currency = 'EURO' THEN round_even(total_sale / 1.09, 2)
            WHEN currency = 'POUNDS' THEN round_even(total_sale / 1.2929, 2) END AS total_sale,
       number_cases, beer_type,
       CASE WHEN record_ms >= 0 THEN record_ms
            ELSE last_value(CASE WHEN record_ms >= 0 THEN record_ms END IGNORE NULLS)
                 OVER (PARTITION BY src_partition ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
       END AS event_ms
FROM beer_orders
