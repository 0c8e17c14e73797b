SELECT *, coalesce(CAST(year(order_date AT TIME ZONE 'UTC') * 100 + month(order_date AT TIME ZONE 'UTC') AS INTEGER),
                   197001) AS order_month
FROM fact_orders
