WITH e AS (
  SELECT *, max(source_timestamp) OVER (PARTITION BY source_table, row_key ORDER BY event_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM {_row_keys}
), l AS (
  SELECT source_table, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day,
         CASE WHEN source_timestamp < newest AND len(list_filter(row_key, lambda k: k IS NULL)) = 0
              THEN (epoch_us(newest) - epoch_us(source_timestamp)) // 1000000 END AS late
  FROM e
)
SELECT source_table, arrival_day, count(*) AS events, count(late) AS late_events,
       max(late) AS max_seconds_late, avg(late) AS mean_seconds_late
FROM l GROUP BY ALL
