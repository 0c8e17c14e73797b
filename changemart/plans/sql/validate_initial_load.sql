WITH f AS (
  SELECT count(*) AS n, count(DISTINCT (order_id, product_key)) AS d,
    count(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)) AS orphan_product,
    count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL)) AS orphan_customer,
    count(*) FILTER (WHERE employee_key IS NOT NULL AND employee_key NOT IN (SELECT employee_key FROM dim_employees WHERE employee_key IS NOT NULL)) AS orphan_employee,
    count(*) FILTER (WHERE shipper_key IS NOT NULL AND shipper_key NOT IN (SELECT shipper_key FROM dim_shippers WHERE shipper_key IS NOT NULL)) AS orphan_shipper,
    count(*) FILTER (WHERE geography_key IS NOT NULL AND geography_key NOT IN (SELECT geography_key FROM dim_geography WHERE geography_key IS NOT NULL)) AS orphan_geography,
    count(*) FILTER (WHERE order_date_key IS NOT NULL AND order_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS orphan_order_date,
    count(*) FILTER (WHERE required_date_key IS NOT NULL AND required_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS orphan_required_date,
    count(*) FILTER (WHERE shipped_date_key IS NOT NULL AND shipped_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS orphan_shipped_date
  FROM fact_orders
), checks AS (
  SELECT 'rows:dim_geography' AS "check", (SELECT count(*) FROM dim_geography) AS value, false AS violation
  UNION ALL SELECT 'rows:dim_customer', (SELECT count(*) FROM dim_customer), false
  UNION ALL SELECT 'rows:dim_products', (SELECT count(*) FROM dim_products), false
  UNION ALL SELECT 'rows:dim_suppliers', (SELECT count(*) FROM dim_suppliers), false
  UNION ALL SELECT 'rows:dim_employees', (SELECT count(*) FROM dim_employees), false
  UNION ALL SELECT 'rows:dim_shippers', (SELECT count(*) FROM dim_shippers), false
  UNION ALL SELECT 'rows:dim_date', (SELECT count(*) FROM dim_date), false
  UNION ALL SELECT 'rows:fact_orders', (SELECT count(*) FROM fact_orders), false
  UNION ALL SELECT 'duplicate_fact_keys', n - d, n - d > 0 FROM f
  UNION ALL SELECT 'orphan_product', orphan_product, orphan_product > 0 FROM f
  UNION ALL SELECT 'orphan_customer', orphan_customer, orphan_customer > 0 FROM f
  UNION ALL SELECT 'orphan_employee', orphan_employee, orphan_employee > 0 FROM f
  UNION ALL SELECT 'orphan_shipper', orphan_shipper, orphan_shipper > 0 FROM f
  UNION ALL SELECT 'orphan_geography', orphan_geography, orphan_geography > 0 FROM f
  UNION ALL SELECT 'orphan_order_date', orphan_order_date, orphan_order_date > 0 FROM f
  UNION ALL SELECT 'orphan_required_date', orphan_required_date, orphan_required_date > 0 FROM f
  UNION ALL SELECT 'orphan_shipped_date', orphan_shipped_date, orphan_shipped_date > 0 FROM f
)
SELECT "check", CAST(value AS BIGINT) AS value, violation FROM checks ORDER BY "check"
