SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS rank,
       customer_id, net_revenue, orders
FROM (SELECT customer_id, CAST(sum(net) AS DECIMAL(38,8)) AS net_revenue,
             CAST(count(DISTINCT order_id) AS BIGINT) AS orders
      FROM {sales_lines} GROUP BY customer_id)
ORDER BY rank LIMIT 10
