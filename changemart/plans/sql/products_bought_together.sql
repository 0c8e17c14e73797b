WITH b AS (SELECT DISTINCT order_id, product_id FROM {sales_lines} WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders,
       any_value(na.orders) AS orders_a, any_value(nb.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM b) / (any_value(na.orders) * any_value(nb.orders)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n na ON na.product_id = x.product_id JOIN n nb ON nb.product_id = y.product_id
GROUP BY 1, 2
