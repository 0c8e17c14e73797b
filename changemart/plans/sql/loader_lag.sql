SELECT w.pipeline_name, w.last_event_id,
       (SELECT max(ingested_at) FROM change_log c WHERE c.event_id = w.last_event_id) AS watermark_ingested_at,
       (SELECT max(ingested_at) FROM change_log) AS newest_ingested_at,
       CAST((SELECT count(*) FROM change_log c WHERE c.event_id > w.last_event_id) AS BIGINT) AS events_behind,
       CASE WHEN (SELECT count(*) FROM change_log c WHERE c.event_id > w.last_event_id) = 0 THEN CAST(0 AS BIGINT)
            ELSE CAST(floor((epoch_us((SELECT max(ingested_at) FROM change_log))
                  - epoch_us((SELECT max(ingested_at) FROM change_log c WHERE c.event_id = w.last_event_id))) / 1000000.0) AS BIGINT)
       END AS lag_seconds
FROM load_watermarks w
