SELECT DISTINCT entity, natural_key FROM (
  SELECT 'customer' AS entity, CASE WHEN json_valid(before_data) THEN before_data::JSON->>'CustomerID' END AS natural_key
  FROM {_pending_events} WHERE source_table = 'Customers'
  UNION ALL
  SELECT 'customer', CASE WHEN json_valid(after_data) THEN after_data::JSON->>'CustomerID' END
  FROM {_pending_events} WHERE source_table = 'Customers'
  UNION ALL
  SELECT 'product', CAST(TRY_CAST(CASE WHEN json_valid(before_data) THEN before_data::JSON->>'ProductID' END AS BIGINT) AS VARCHAR)
  FROM {_pending_events} WHERE source_table = 'Products'
  UNION ALL
  SELECT 'product', CAST(TRY_CAST(CASE WHEN json_valid(after_data) THEN after_data::JSON->>'ProductID' END AS BIGINT) AS VARCHAR)
  FROM {_pending_events} WHERE source_table = 'Products'
) WHERE natural_key IS NOT NULL
