WITH changes AS (
  SELECT topic, "partition", "offset", any_value(op) AS op, any_value("timestamp") AS ts
  FROM {_envelopes}
  WHERE parsed IS NOT NULL AND op IN ('r', 'c', 'u', 'd', 't')
  GROUP BY ALL
)
SELECT topic, op AS operation, date_trunc('hour', ts) AS window_start, CAST(count(*) AS BIGINT) AS changes,
       min(ts) AS first_offset_time, max(ts) AS last_offset_time
FROM changes GROUP BY ALL
