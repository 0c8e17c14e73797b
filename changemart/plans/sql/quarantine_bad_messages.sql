SELECT topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset,
       CASE WHEN is_tombstone THEN 'tombstone'
            WHEN parsed IS NULL THEN 'malformed_json'
            ELSE 'unsupported_operation' END AS error_type,
       value_text AS raw_event
FROM {_envelopes}
WHERE is_tombstone OR parsed IS NULL OR op IS NULL OR op NOT IN ('r', 'c', 'u', 'd', 't')
