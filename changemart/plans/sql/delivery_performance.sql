WITH o AS (
  SELECT * FROM {active_order_facts} QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY product_key) = 1
), s AS (
  SELECT * FROM dim_shippers
  QUALIFY row_number() OVER (PARTITION BY shipper_key ORDER BY updated_at DESC, is_deleted DESC) = 1
)
SELECT o.shipper_key, CAST(date_trunc('month', order_date AT TIME ZONE 'UTC') AS DATE) AS order_month,
       any_value(s.company_name) AS shipper_name, count(*) AS orders, count(shipped_date) AS shipped_orders,
       count(*) FILTER (shipped_date > required_date) AS late_orders,
       avg(epoch_us(shipped_date) - epoch_us(order_date)) / 86400000000.0 AS mean_days_to_ship,
       CAST(sum(freight) AS DECIMAL(38,4)) AS freight
FROM o LEFT JOIN s ON s.shipper_key = o.shipper_key
GROUP BY 1, 2
