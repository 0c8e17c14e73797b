WITH s AS (SELECT * FROM {sales_lines} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
first AS (SELECT customer_id, min(order_month) AS cohort_month FROM s GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / cohort_size AS share,
       CAST(sum(net) AS DECIMAL(38,8)) AS net_revenue
FROM s JOIN first USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_size
