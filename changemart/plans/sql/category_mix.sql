SELECT category_name, net_revenue,
       CASE WHEN sum(net_revenue) OVER () = 0 THEN NULL
            ELSE CAST(net_revenue AS DOUBLE) / CAST(sum(net_revenue) OVER () AS DOUBLE) END AS share
FROM (SELECT category_name, CAST(sum(net) AS DECIMAL(38,8)) AS net_revenue FROM {sales_lines} GROUP BY category_name)
