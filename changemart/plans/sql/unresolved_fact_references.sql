WITH l AS (SELECT * FROM {current_order_lines}),
checks AS (
  SELECT order_id, product_id, 'product' AS reference, CAST(product_id AS VARCHAR) AS missing_value,
         product_id IS NOT NULL AND (
           CAST(product_id AS BIGINT) IN (SELECT product_alternate_key FROM dim_products WHERE product_alternate_key IS NOT NULL)
           OR product_id IN (SELECT product_id FROM {products_current} WHERE product_id IS NOT NULL)) AS ok
  FROM l
  UNION ALL
  SELECT order_id, product_id, 'customer', customer_id,
         customer_id IS NOT NULL AND (
           customer_id IN (SELECT customer_alternate_key FROM dim_customer WHERE customer_alternate_key IS NOT NULL)
           OR customer_id IN (SELECT customer_id FROM {customers_current} WHERE customer_id IS NOT NULL))
  FROM l
  UNION ALL
  SELECT order_id, product_id, 'employee', CAST(employee_id AS VARCHAR),
         employee_id IS NULL OR CAST(employee_id AS BIGINT) IN (SELECT employee_alternate_key FROM dim_employees WHERE employee_alternate_key IS NOT NULL)
  FROM l
  UNION ALL
  SELECT order_id, product_id, 'shipper', CAST(ship_via AS VARCHAR),
         ship_via IS NULL OR CAST(ship_via AS BIGINT) IN (SELECT shipper_alternate_key FROM dim_shippers WHERE shipper_alternate_key IS NOT NULL)
  FROM l
)
SELECT order_id, product_id, reference, missing_value FROM checks WHERE NOT ok
