WITH e AS (
  SELECT event_id, operation, source_timestamp,
         CASE WHEN json_valid(after_data) THEN after_data::JSON END AS a,
         CASE WHEN json_valid(before_data) THEN before_data::JSON END AS b
  FROM change_log WHERE source_table = 'Customers' AND operation IN ('c', 'u', 'd', 'r')
)
SELECT event_id, operation, source_timestamp, coalesce(a->>'CustomerID', b->>'CustomerID') AS customer_id,
       CAST(row_number() OVER (PARTITION BY coalesce(a->>'CustomerID', b->>'CustomerID') ORDER BY event_id) AS INTEGER) AS version_number,
       b->>'City' AS old_city, a->>'City' AS new_city, b->>'Address' AS old_address, a->>'Address' AS new_address,
       b->>'ContactName' AS old_contact_name, a->>'ContactName' AS new_contact_name
FROM e
