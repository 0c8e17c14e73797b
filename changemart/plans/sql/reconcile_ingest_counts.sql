WITH s AS (
  SELECT topic, "partition", "offset",
         bool_or(parsed IS NOT NULL AND coalesce(op IN ('r', 'c', 'u', 'd', 't'), false)) AS is_change
  FROM {_envelopes} GROUP BY ALL
), l AS (
  SELECT DISTINCT kafka_topic AS topic, kafka_partition AS "partition", kafka_offset AS "offset" FROM change_log
), j AS (
  SELECT coalesce(s.topic, l.topic) AS topic, coalesce(s.is_change, false) AS is_change,
         s.topic IS NOT NULL AS in_stream, l.topic IS NOT NULL AS in_log
  FROM s FULL OUTER JOIN l ON s.topic = l.topic AND s."partition" = l."partition" AND s."offset" = l."offset"
)
SELECT topic,
       CAST(count(*) FILTER (WHERE is_change) AS BIGINT) AS stream_changes,
       CAST(count(*) FILTER (WHERE is_change AND in_log) AS BIGINT) AS logged,
       CAST(count(*) FILTER (WHERE is_change) - count(*) FILTER (WHERE is_change AND in_log) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE NOT in_stream AND in_log) AS BIGINT) AS log_only
FROM j GROUP BY topic
