SELECT event_id, source_table, operation, source_timestamp, before_data, after_data
FROM {_pending_events}
ORDER BY event_id LIMIT 1000
