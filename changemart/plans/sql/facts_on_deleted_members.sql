WITH af AS (SELECT * FROM {_latest_fact} WHERE is_deleted = 0)
SELECT af.order_id, af.product_key, 'customer' AS member, c.customer_key AS member_key
FROM af JOIN {_latest_customer} c ON c.customer_key = af.customer_key WHERE c.is_deleted = 1
UNION ALL
SELECT af.order_id, af.product_key, 'product', p.product_key
FROM af JOIN {_latest_product} p ON p.product_key = af.product_key WHERE p.is_deleted = 1
