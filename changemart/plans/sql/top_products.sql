SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER) AS rank,
       product_id, net_revenue, units
FROM (SELECT product_id, CAST(sum(net) AS DECIMAL(38,8)) AS net_revenue, CAST(sum(quantity) AS BIGINT) AS units
      FROM {sales_lines} GROUP BY product_id)
ORDER BY rank LIMIT 10
