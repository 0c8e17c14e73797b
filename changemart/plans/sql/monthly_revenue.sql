SELECT order_month, CAST(sum(net) AS DECIMAL(38,8)) AS net_revenue FROM {sales_lines} GROUP BY order_month
