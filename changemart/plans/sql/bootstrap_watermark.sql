SELECT pipeline_name, last_event_id, false AS created
FROM load_watermarks WHERE pipeline_name = 'warehouse_incremental'
UNION ALL
SELECT 'warehouse_incremental', coalesce((SELECT max(event_id) FROM change_log), 0), true
WHERE NOT EXISTS (SELECT 1 FROM load_watermarks WHERE pipeline_name = 'warehouse_incremental')
