SELECT CAST(sum(net) AS DOUBLE) / nullif(CAST(count(DISTINCT order_id) AS DOUBLE), 0) AS average_order_value
FROM {sales_lines}
