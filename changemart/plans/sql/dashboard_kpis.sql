SELECT CAST(sum(net) AS DECIMAL(38,8)) AS net_revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(net) AS DOUBLE) / nullif(CAST(count(DISTINCT order_id) AS DOUBLE), 0) AS average_order_value,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(avg(CAST(round(CAST(discount AS DECIMAL(12,8)), 4) AS DECIMAL(5,4))) AS DOUBLE) AS average_discount,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products_sold
FROM {sales_lines}
