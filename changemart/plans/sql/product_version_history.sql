WITH e AS (
  SELECT *, after_data IS NULL OR operation IS NOT DISTINCT FROM 'd' AS gone,
         TRY_CAST(i->>'ProductID' AS INTEGER) AS product_id,
         {'product_name': i->>'ProductName', 'supplier_id': TRY_CAST(i->>'SupplierID' AS INTEGER),
          'category_id': TRY_CAST(i->>'CategoryID' AS INTEGER), 'quantity_per_unit': i->>'QuantityPerUnit',
          'unit_price': TRY_CAST(i->>'UnitPrice' AS DECIMAL(19,4)),
          'discontinued': TRY_CAST(i->>'Discontinued' AS BOOLEAN)} AS v
  FROM (SELECT *, CASE WHEN json_valid(coalesce(after_data, before_data))
                       THEN coalesce(after_data, before_data)::JSON END AS i
        FROM change_log WHERE source_table = 'Products' AND source_timestamp IS NOT NULL)
), moments AS (
  SELECT *, lag(gone) OVER w AS last_gone, lag(v) OVER w AS last_v
  FROM (SELECT * FROM e WHERE product_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_id, source_timestamp ORDER BY event_id DESC) = 1)
  WINDOW w AS (PARTITION BY product_id ORDER BY source_timestamp)
), edges AS (
  SELECT *, lead(source_timestamp) OVER (PARTITION BY product_id ORDER BY source_timestamp) AS valid_to
  FROM moments WHERE gone OR last_gone IS NULL OR last_gone OR v IS DISTINCT FROM last_v
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY source_timestamp) AS INTEGER) AS version_number,
       source_timestamp AS valid_from, valid_to, v.product_name, v.supplier_id, v.category_id, v.quantity_per_unit,
       v.unit_price, v.discontinued
FROM edges WHERE NOT gone
