SELECT order_id, product_key, geography_key, customer_key, employee_key, shipper_key, order_date_key, required_date_key, shipped_date_key, freight, ship_name, unit_price, quantity, discount, order_date, shipped_date, required_date, updated_at, is_deleted FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_key
    ORDER BY updated_at DESC, is_deleted DESC, geography_key ASC NULLS FIRST, customer_key ASC NULLS FIRST, employee_key ASC NULLS FIRST, shipper_key ASC NULLS FIRST, order_date_key ASC NULLS FIRST, required_date_key ASC NULLS FIRST, shipped_date_key ASC NULLS FIRST, freight ASC NULLS FIRST, ship_name ASC NULLS FIRST, unit_price ASC NULLS FIRST, quantity ASC NULLS FIRST, discount ASC NULLS FIRST, order_date ASC NULLS FIRST, shipped_date ASC NULLS FIRST, required_date ASC NULLS FIRST) AS rn
  FROM fact_orders
) WHERE rn = 1
