SELECT product_key, product_alternate_key, supplier_key, product_name, category_name, quantity_per_unit, unit_price, units_in_stock, units_on_order, reorder_level, discontinued, start_date, end_date, updated_at, is_deleted FROM (
  SELECT *, row_number() OVER (PARTITION BY product_key
    ORDER BY updated_at DESC, (end_date IS NULL) DESC, is_deleted DESC, product_alternate_key ASC NULLS FIRST, supplier_key ASC NULLS FIRST, product_name ASC NULLS FIRST, category_name ASC NULLS FIRST, quantity_per_unit ASC NULLS FIRST, unit_price ASC NULLS FIRST, units_in_stock ASC NULLS FIRST, units_on_order ASC NULLS FIRST, reorder_level ASC NULLS FIRST, discontinued ASC NULLS FIRST, start_date ASC NULLS FIRST) AS rn
  FROM dim_products
) WHERE rn = 1
