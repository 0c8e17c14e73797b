SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC NULLS LAST, ship_country ASC NULLS LAST) AS INTEGER) AS rank,
       ship_country, net_revenue
FROM (SELECT ship_country, CAST(sum(net) AS DECIMAL(38,8)) AS net_revenue FROM {sales_lines} GROUP BY ship_country)
ORDER BY rank LIMIT 10
