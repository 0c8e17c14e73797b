SELECT source_table, CAST(count(*) AS BIGINT) AS events
FROM {_pending_events}
WHERE source_table IS NULL OR source_table NOT IN ('Customers', 'Products', 'Orders', 'Order Details')
GROUP BY source_table
