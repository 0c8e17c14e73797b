WITH bounds AS (
  SELECT max(last_event_id) FILTER (pipeline_name = 'warehouse_export') AS low,
         max(last_event_id) FILTER (pipeline_name = 'warehouse_incremental') AS high FROM load_watermarks
), touched AS (
  SELECT DISTINCT TRY_CAST(unnest([CASE WHEN json_valid(before_data) THEN before_data::JSON->>'OrderID' END,
                                   CASE WHEN json_valid(after_data) THEN after_data::JSON->>'OrderID' END]) AS BIGINT) AS order_id
  FROM change_log, bounds WHERE source_table IN ('Orders', 'Order Details') AND event_id > low AND event_id <= high
)
SELECT CAST(order_id AS BIGINT) AS order_id, CAST(product_key AS BIGINT) AS product_key,
       CASE WHEN is_deleted = 0 THEN 'upsert' ELSE 'delete' END AS change
FROM {_latest_fact} WHERE order_id IN (SELECT order_id FROM touched WHERE order_id IS NOT NULL)
