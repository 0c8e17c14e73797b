SELECT CAST(row_number() OVER (ORDER BY order_date DESC NULLS LAST, order_id ASC) AS INTEGER) AS rank,
       order_id, order_date, customer_id, ship_country, lines, units, net_revenue
FROM (SELECT order_id,
             arg_min(order_date, product_key) AS order_date,
             arg_min(customer_id, product_key) AS customer_id,
             arg_min(ship_country, product_key) AS ship_country,
             CAST(count(*) AS BIGINT) AS lines,
             CAST(sum(quantity) AS BIGINT) AS units,
             CAST(sum(net) AS DECIMAL(38,8)) AS net_revenue
      FROM {sales_lines} GROUP BY order_id)
ORDER BY rank LIMIT 10
