SELECT *, after_data IS NULL OR operation IS NOT DISTINCT FROM 'd' AS gone FROM (
  SELECT event_id, operation, after_data, source_timestamp, a,
         TRY_CAST(coalesce(a->>'ProductID', b->>'ProductID') AS INTEGER) AS product_id
  FROM (SELECT *, CASE WHEN json_valid(after_data) THEN after_data::JSON END AS a,
                  CASE WHEN json_valid(before_data) THEN before_data::JSON END AS b
        FROM change_log WHERE source_table = 'Products'))
WHERE product_id IS NOT NULL AND source_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, source_timestamp ORDER BY event_id DESC) = 1
