WITH m AS (
  SELECT product_id, gone, source_timestamp AT TIME ZONE 'UTC' AS since,
         lead(source_timestamp) OVER (PARTITION BY product_id ORDER BY source_timestamp) AT TIME ZONE 'UTC' AS until,
         TRY_CAST(a->>'UnitsInStock' AS SMALLINT) AS units_in_stock, TRY_CAST(a->>'UnitsOnOrder' AS SMALLINT) AS units_on_order,
         TRY_CAST(a->>'ReorderLevel' AS SMALLINT) AS reorder_level
  FROM {_product_moments}
), days AS (
  SELECT CAST(unnest(generate_series(date_trunc('day', (SELECT min(since) FROM m)), (SELECT max(since) FROM m), INTERVAL 1 DAY)) AS DATE) AS day
), lowest AS (
  SELECT product_id, day, min(units_in_stock) AS lowest_units_in_stock
  FROM days JOIN m ON NOT gone AND since < day + INTERVAL 1 DAY AND (until IS NULL OR until > day) GROUP BY ALL
)
SELECT product_id, day, units_in_stock, units_on_order, reorder_level, lowest_units_in_stock
FROM days JOIN m ON NOT gone AND since < day + INTERVAL 1 DAY AND (until IS NULL OR until >= day + INTERVAL 1 DAY)
JOIN lowest USING (product_id, day)
