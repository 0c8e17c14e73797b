WITH names AS (
  SELECT DISTINCT territory_key, first_value(region_description) OVER (
    PARTITION BY territory_key ORDER BY updated_at DESC, region_description ASC NULLS LAST) AS region
  FROM dim_territories
), covered AS (
  SELECT DISTINCT employee_key, territory_key, first_value(is_deleted) OVER (
    PARTITION BY employee_key, territory_key ORDER BY updated_at DESC, is_deleted DESC) AS gone
  FROM fact_employee_territories
), regions AS (
  SELECT DISTINCT employee_key, region FROM covered JOIN names USING (territory_key)
  WHERE gone = 0 AND region IS NOT NULL
)
SELECT region, count(DISTINCT employee_key) AS employees, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(unit_price * quantity * (1 - CAST(round(CAST(discount AS DECIMAL(12,8)), 4) AS DECIMAL(5,4))) AS DECIMAL(38,8))) AS DECIMAL(38,8)) AS net_revenue
FROM {active_order_facts} LEFT JOIN regions USING (employee_key)
GROUP BY region
