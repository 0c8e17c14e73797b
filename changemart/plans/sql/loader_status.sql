SELECT w.pipeline_name, w.last_event_id,
       CAST((SELECT coalesce(max(event_id), 0) FROM change_log) AS BIGINT) AS latest_event_id,
       CAST((SELECT count(*) FROM change_log c WHERE c.event_id > w.last_event_id AND NOT c.processed) AS BIGINT) AS pending_events,
       w.initialized_at, w.updated_at,
       (SELECT count(*) FROM change_log c WHERE c.event_id > w.last_event_id AND NOT c.processed) = 0 AS healthy
FROM load_watermarks w
