WITH lf AS (SELECT * FROM {_latest_fact}
), af AS (SELECT * FROM lf WHERE is_deleted = 0),
lc AS (SELECT * FROM {_latest_customer}),
lp AS (SELECT * FROM {_latest_product_tombstone_first}),
f AS (
  SELECT count(*) AS n, count(DISTINCT (order_id, product_key)) AS d,
    count(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)) AS orphan_product,
    count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL)) AS orphan_customer,
    count(*) FILTER (WHERE employee_key IS NOT NULL AND employee_key NOT IN (SELECT employee_key FROM dim_employees WHERE employee_key IS NOT NULL)) AS orphan_employee,
    count(*) FILTER (WHERE shipper_key IS NOT NULL AND shipper_key NOT IN (SELECT shipper_key FROM dim_shippers WHERE shipper_key IS NOT NULL)) AS orphan_shipper,
    count(*) FILTER (WHERE geography_key IS NOT NULL AND geography_key NOT IN (SELECT geography_key FROM dim_geography WHERE geography_key IS NOT NULL)) AS orphan_geography
  FROM af
), checks AS (
  SELECT 'dup_active_facts' AS "check", n - d AS value, n - d > 0 AS violation FROM f
  UNION ALL SELECT 'dup_active_customers', count(*) - count(DISTINCT customer_alternate_key),
                   count(*) - count(DISTINCT customer_alternate_key) > 0 FROM lc WHERE is_deleted = 0
  UNION ALL SELECT 'dup_open_products', count(*) - count(DISTINCT product_alternate_key),
                   count(*) - count(DISTINCT product_alternate_key) > 0 FROM lp WHERE is_deleted = 0 AND end_date IS NULL
  UNION ALL SELECT 'orphan_product', orphan_product, orphan_product > 0 FROM f
  UNION ALL SELECT 'orphan_customer', orphan_customer, orphan_customer > 0 FROM f
  UNION ALL SELECT 'orphan_employee', orphan_employee, orphan_employee > 0 FROM f
  UNION ALL SELECT 'orphan_shipper', orphan_shipper, orphan_shipper > 0 FROM f
  UNION ALL SELECT 'orphan_geography', orphan_geography, orphan_geography > 0 FROM f
  UNION ALL SELECT 'active_facts', count(*) FILTER (WHERE is_deleted = 0), false FROM lf
  UNION ALL SELECT 'deleted_facts', count(*) FILTER (WHERE is_deleted = 1), false FROM lf
)
SELECT "check", CAST(value AS BIGINT) AS value, violation FROM checks ORDER BY "check"
