SELECT * FROM change_log
WHERE NOT processed
  AND event_id > (SELECT last_event_id FROM load_watermarks WHERE pipeline_name = 'warehouse_incremental')
