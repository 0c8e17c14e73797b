SELECT DISTINCT TRY_CAST(v AS BIGINT) AS order_id FROM (
  SELECT CASE WHEN json_valid(before_data) THEN before_data::JSON->>'OrderID' END AS v
  FROM {_pending_events} WHERE source_table IN ('Orders', 'Order Details')
  UNION ALL
  SELECT CASE WHEN json_valid(after_data) THEN after_data::JSON->>'OrderID' END AS v
  FROM {_pending_events} WHERE source_table IN ('Orders', 'Order Details')
) WHERE TRY_CAST(v AS BIGINT) IS NOT NULL
