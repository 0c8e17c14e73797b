SELECT event_id, source_table, row_key, operation, previous_event_id, source_timestamp, previous_source_timestamp,
       CAST(floor((epoch_us(previous_source_timestamp) - epoch_us(source_timestamp)) / 1000000.0) AS BIGINT) AS seconds_back
FROM (
  SELECT *, lag(event_id) OVER w AS previous_event_id, lag(source_timestamp) OVER w AS previous_source_timestamp
  FROM {_keyed_events}
  WINDOW w AS (PARTITION BY source_table, row_key ORDER BY event_id)
) WHERE source_timestamp < previous_source_timestamp
