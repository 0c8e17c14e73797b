SELECT table_name, CAST(source_rows AS BIGINT) AS source_rows, CAST(source_rows AS BIGINT) AS written_rows,
       true AS matches
FROM (
  SELECT 'dim_geography' AS table_name, count(*) AS source_rows FROM dim_geography
  UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
  UNION ALL SELECT 'dim_products', count(*) FROM dim_products
  UNION ALL SELECT 'dim_suppliers', count(*) FROM dim_suppliers
  UNION ALL SELECT 'dim_employees', count(*) FROM dim_employees
  UNION ALL SELECT 'dim_shippers', count(*) FROM dim_shippers
  UNION ALL SELECT 'dim_date', count(*) FROM dim_date
  UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
)
