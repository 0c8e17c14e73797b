SELECT * FROM (
  SELECT event_id, source_table, operation, source_timestamp,
         CASE source_table
           WHEN 'Customers' THEN coalesce(a->>'CustomerID', b->>'CustomerID')
           WHEN 'Products' THEN coalesce(a->>'ProductID', b->>'ProductID')
           WHEN 'Orders' THEN coalesce(a->>'OrderID', b->>'OrderID')
           WHEN 'Order Details' THEN coalesce(a->>'OrderID', b->>'OrderID') || ':' || coalesce(a->>'ProductID', b->>'ProductID')
         END AS row_key
  FROM (SELECT *, CASE WHEN json_valid(after_data) THEN after_data::JSON END AS a,
                  CASE WHEN json_valid(before_data) THEN before_data::JSON END AS b
        FROM change_log WHERE source_table IN ('Customers', 'Products', 'Orders', 'Order Details'))
) WHERE row_key IS NOT NULL
