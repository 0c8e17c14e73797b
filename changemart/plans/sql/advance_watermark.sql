WITH w AS (SELECT last_event_id AS w FROM load_watermarks WHERE pipeline_name = 'warehouse_incremental'),
batch AS (SELECT event_id FROM {_pending_events} ORDER BY event_id LIMIT 1000),
high AS (SELECT coalesce((SELECT max(event_id) FROM batch), (SELECT w FROM w)) AS high)
SELECT 'warehouse_incremental' AS pipeline_name, (SELECT w FROM w) AS previous_event_id,
       (SELECT high FROM high) AS last_event_id,
       CAST((SELECT count(*) FROM change_log WHERE NOT processed AND event_id > (SELECT w FROM w)
             AND event_id <= (SELECT high FROM high)) AS BIGINT) AS marked
