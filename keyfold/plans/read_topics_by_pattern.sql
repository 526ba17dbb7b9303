-- Every record of the topics whose whole name matches mkt\..*, copies dropped.
SELECT topic, src_partition, src_offset, record_key, payload, record_ts
FROM (SELECT *, row_number() OVER (PARTITION BY topic, src_partition, src_offset) AS rn
      FROM topic_records WHERE regexp_full_match(topic, 'mkt\..*'))
WHERE rn = 1
