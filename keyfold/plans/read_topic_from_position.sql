-- Every record of the trade topic from the earliest position, copies dropped.
WITH records AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, src_partition, src_offset) AS rn
                   FROM topic_records WHERE topic = 'mkt.trades')
    WHERE rn = 1)
SELECT topic, src_partition, src_offset, record_key, payload, record_ts FROM records
