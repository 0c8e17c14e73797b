WITH change_log AS (
  SELECT * FROM main.change_log
  WHERE event_id <= (SELECT last_event_id FROM load_watermarks WHERE pipeline_name = 'warehouse_incremental')
), src AS (SELECT CAST(order_id AS BIGINT) AS order_id, CAST(product_id AS BIGINT) AS product_id, *
           EXCLUDE (order_id, product_id) FROM {current_order_lines}
), wh AS (
  SELECT f.*, s.product_id, s.customer_id,
         count(*) OVER (PARTITION BY f.order_id, s.product_id) AS n
  FROM {active_order_facts} f JOIN {sales_lines} s ON s.order_id = f.order_id AND s.product_key = f.product_key
), pairs AS (
  SELECT coalesce(w.order_id, s.order_id) AS order_id, coalesce(w.product_id, s.product_id) AS product_id,
         coalesce(w.n, 0) AS warehouse_lines, s.order_id IS NOT NULL AS in_source,
         concat_ws(',',
           CASE WHEN w.customer_id IS DISTINCT FROM s.customer_id THEN 'customer_id' END,
           CASE WHEN w.discount IS DISTINCT FROM s.discount THEN 'discount' END,
           CASE WHEN w.freight IS DISTINCT FROM s.freight THEN 'freight' END,
           CASE WHEN w.order_date IS DISTINCT FROM s.order_date THEN 'order_date' END,
           CASE WHEN w.quantity IS DISTINCT FROM s.quantity THEN 'quantity' END,
           CASE WHEN w.required_date IS DISTINCT FROM s.required_date THEN 'required_date' END,
           CASE WHEN w.shipped_date IS DISTINCT FROM s.shipped_date THEN 'shipped_date' END,
           CASE WHEN w.unit_price IS DISTINCT FROM s.unit_price THEN 'unit_price' END) AS differing
  FROM wh w FULL JOIN src s ON s.order_id = w.order_id AND s.product_id IS NOT DISTINCT FROM w.product_id
)
SELECT DISTINCT order_id, product_id, status, CASE WHEN status = 'changed' THEN differing END AS changed_columns,
       warehouse_lines
FROM (SELECT *, CASE WHEN warehouse_lines = 0 THEN 'missing' WHEN NOT in_source THEN 'surplus'
                     WHEN warehouse_lines > 1 THEN 'duplicated' WHEN differing <> '' THEN 'changed' END AS status
      FROM pairs) WHERE status IS NOT NULL
