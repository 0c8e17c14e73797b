SELECT source_table, CAST(rank AS INTEGER) AS rank, row_key, events FROM (
  SELECT source_table, row_key, events,
         row_number() OVER (PARTITION BY source_table ORDER BY events DESC, row_key ASC) AS rank
  FROM (SELECT source_table, row_key, CAST(count(*) AS BIGINT) AS events FROM {_keyed_events} GROUP BY ALL)
) WHERE rank <= 10
