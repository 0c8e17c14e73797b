SELECT DISTINCT topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset
FROM {_envelopes}
WHERE parsed IS NOT NULL AND op IN ('r', 'c', 'u', 'd', 't')
  AND (topic, "partition", "offset") NOT IN (SELECT (kafka_topic, kafka_partition, kafka_offset) FROM change_log)
