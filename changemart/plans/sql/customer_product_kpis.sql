SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products_sold
FROM {sales_lines}
