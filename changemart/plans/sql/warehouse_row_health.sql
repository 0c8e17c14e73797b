SELECT 'dim_geography' AS table_name, (SELECT count(*) FROM dim_geography) AS stored_rows,
       count(*) FILTER (WHERE is_deleted = 0) AS active_rows, count(*) FILTER (WHERE is_deleted = 1) AS deleted_rows
FROM {_latest_geography}
UNION ALL
SELECT 'dim_customer', (SELECT count(*) FROM dim_customer), count(*) FILTER (WHERE is_deleted = 0),
       count(*) FILTER (WHERE is_deleted = 1) FROM {_latest_customer}
UNION ALL
SELECT 'dim_products', (SELECT count(*) FROM dim_products), count(*) FILTER (WHERE is_deleted = 0),
       count(*) FILTER (WHERE is_deleted = 1) FROM {_latest_product}
UNION ALL
SELECT 'dim_suppliers', (SELECT count(*) FROM dim_suppliers), count(*) FILTER (WHERE is_deleted = 0),
       count(*) FILTER (WHERE is_deleted = 1)
FROM (SELECT *, row_number() OVER (PARTITION BY supplier_key ORDER BY updated_at DESC, is_deleted DESC) AS rn
      FROM dim_suppliers) WHERE rn = 1
UNION ALL
SELECT 'dim_employees', (SELECT count(*) FROM dim_employees), count(*) FILTER (WHERE is_deleted = 0),
       count(*) FILTER (WHERE is_deleted = 1)
FROM (SELECT *, row_number() OVER (PARTITION BY employee_key ORDER BY updated_at DESC, is_deleted DESC) AS rn
      FROM dim_employees) WHERE rn = 1
UNION ALL
SELECT 'dim_shippers', (SELECT count(*) FROM dim_shippers), count(*) FILTER (WHERE is_deleted = 0),
       count(*) FILTER (WHERE is_deleted = 1)
FROM (SELECT *, row_number() OVER (PARTITION BY shipper_key ORDER BY updated_at DESC, is_deleted DESC) AS rn
      FROM dim_shippers) WHERE rn = 1
UNION ALL
SELECT 'dim_date', count(*), count(*), 0 FROM dim_date
UNION ALL
SELECT 'fact_orders', (SELECT count(*) FROM fact_orders), count(*) FILTER (WHERE is_deleted = 0),
       count(*) FILTER (WHERE is_deleted = 1) FROM {_latest_fact}
