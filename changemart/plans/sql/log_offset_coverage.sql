SELECT kafka_topic, kafka_partition, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       CAST(count(*) AS BIGINT) AS logged,
       CAST(max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS BIGINT) AS missing,
       min(kafka_timestamp) AS first_timestamp, max(kafka_timestamp) AS last_timestamp
FROM change_log GROUP BY kafka_topic, kafka_partition
