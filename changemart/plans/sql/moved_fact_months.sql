WITH m AS (
  SELECT *, coalesce(CAST(year(order_date AT TIME ZONE 'UTC') * 100 + month(order_date AT TIME ZONE 'UTC') AS INTEGER), 197001) AS month
  FROM fact_orders
), latest AS (
  SELECT order_id, product_key, month AS latest_month, is_deleted AS latest_is_deleted FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, product_key ORDER BY updated_at DESC, is_deleted DESC, month DESC) AS rn FROM m
  ) WHERE rn = 1
), spans AS (
  SELECT order_id, product_key, CAST(count(DISTINCT month) AS BIGINT) AS months FROM m GROUP BY ALL HAVING count(DISTINCT month) >= 2
)
SELECT s.order_id, s.product_key, s.months, l.latest_month, l.latest_is_deleted
FROM spans s JOIN latest l USING (order_id, product_key)
