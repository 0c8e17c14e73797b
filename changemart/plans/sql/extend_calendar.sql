WITH days AS (
  SELECT DISTINCT d FROM (
    SELECT CAST(order_date AT TIME ZONE 'UTC' AS DATE) AS d FROM {current_order_lines}
    UNION ALL SELECT CAST(required_date AT TIME ZONE 'UTC' AS DATE) FROM {current_order_lines}
    UNION ALL SELECT CAST(shipped_date AT TIME ZONE 'UTC' AS DATE) FROM {current_order_lines}
  ) WHERE d IS NOT NULL
)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
       CAST(year(d) AS INTEGER) AS calendar_year, CAST(quarter(d) AS INTEGER) AS calendar_season,
       ['Winter', 'Spring', 'Summer', 'Autumn'][quarter(d)] AS season_name,
       CAST(month(d) AS INTEGER) AS month_number, strftime(d, '%B') AS month_name,
       CAST(day(d) AS INTEGER) AS day_number, CAST(isodow(d) AS INTEGER) AS day_of_week,
       strftime(d, '%A') AS day_of_week_name
FROM days
WHERE CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)
