-- Raw records with a key, numbered per (topic, key) by partition and offset.
SELECT topic, record_key,
       CAST(row_number() OVER (PARTITION BY topic, record_key ORDER BY log_partition, log_offset) AS INTEGER)
         AS position,
       log_partition, log_offset, log_ts
FROM (SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM topic_records)
WHERE record_key IS NOT NULL
