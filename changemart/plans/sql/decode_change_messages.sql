SELECT topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS kafka_timestamp,
       CASE WHEN key_text IS NULL THEN NULL WHEN json_valid(key_text) THEN key_text
            ELSE CAST(json_object('raw', key_text) AS VARCHAR) END AS event_key,
       CASE WHEN json_extract(envelope, '$.before') IS NULL OR json_type(json_extract(envelope, '$.before')) = 'NULL'
            THEN NULL ELSE CAST(json_extract(envelope, '$.before') AS VARCHAR) END AS before_data,
       CASE WHEN json_extract(envelope, '$.after') IS NULL OR json_type(json_extract(envelope, '$.after')) = 'NULL'
            THEN NULL ELSE CAST(json_extract(envelope, '$.after') AS VARCHAR) END AS after_data,
       op AS operation,
       json_extract_string(envelope, '$.source.db') AS source_database,
       json_extract_string(envelope, '$.source.schema') AS source_schema,
       json_extract_string(envelope, '$.source.table') AS source_table,
       json_extract_string(envelope, '$.source.change_lsn') AS source_change_lsn,
       json_extract_string(envelope, '$.source.commit_lsn') AS source_commit_lsn,
       epoch_ms(TRY_CAST(json_extract_string(envelope, '$.source.ts_ms') AS BIGINT)) AS source_timestamp,
       coalesce(lower(json_extract_string(envelope, '$.source.snapshot')) IN ('true', 'last'), false) AS is_snapshot
FROM {_envelopes}
WHERE parsed IS NOT NULL AND op IN ('r', 'c', 'u', 'd', 't')
