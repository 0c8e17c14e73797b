-- :run_at stands for the time of the load.
WITH changed AS (
  SELECT CAST(natural_key AS BIGINT) AS id FROM {changed_dimension_keys} WHERE entity = 'product'
), stored AS (
  SELECT * FROM {_latest_product}
  QUALIFY row_number() OVER (PARTITION BY product_alternate_key
                             ORDER BY (end_date IS NULL) DESC, updated_at DESC, product_key DESC) = 1
), suppliers AS (
  SELECT supplier_alternate_key, supplier_key FROM (
    SELECT * FROM dim_suppliers
    QUALIFY row_number() OVER (PARTITION BY supplier_key ORDER BY updated_at DESC, is_deleted DESC) = 1)
  QUALIFY row_number() OVER (PARTITION BY supplier_alternate_key ORDER BY updated_at DESC, supplier_key) = 1
), keys AS (SELECT * FROM {assign_surrogate_keys} WHERE entity = 'product')
SELECT k.surrogate_key AS product_key, c.id AS product_alternate_key, s.supplier_key, p.product_name,
       coalesce(['Beverages', 'Condiments', 'Confections', 'Dairy Products', 'Grains/Cereals', 'Meat/Poultry', 'Produce',
                 'Seafood'][CASE WHEN p.category_id BETWEEN 1 AND 8 THEN p.category_id END], d.category_name) AS category_name,
       p.quantity_per_unit, p.unit_price, p.units_in_stock, p.units_on_order, p.reorder_level,
       CAST(p.discontinued AS TINYINT) AS discontinued, coalesce(d.start_date, p.source_timestamp) AS start_date,
       CAST(NULL AS TIMESTAMPTZ) AS end_date, coalesce(p.source_timestamp, :run_at) AS updated_at, CAST(0 AS TINYINT) AS is_deleted
FROM changed c JOIN {products_current} p ON p.product_id = c.id
JOIN keys k ON k.natural_key = CAST(c.id AS VARCHAR)
LEFT JOIN stored d ON d.product_alternate_key = c.id
LEFT JOIN suppliers s ON s.supplier_alternate_key = p.supplier_id
UNION ALL
SELECT d.* REPLACE (:run_at AS end_date, :run_at AS updated_at, CAST(1 AS TINYINT) AS is_deleted)
FROM changed c JOIN stored d ON d.product_alternate_key = c.id
WHERE c.id NOT IN (SELECT product_id FROM {products_current} WHERE product_id IS NOT NULL)
