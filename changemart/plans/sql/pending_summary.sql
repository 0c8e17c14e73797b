SELECT source_table, operation, CAST(count(*) AS BIGINT) AS event_count,
       min(ingested_at) AS oldest_event_at, max(ingested_at) AS newest_event_at
FROM change_log WHERE NOT processed GROUP BY ALL
