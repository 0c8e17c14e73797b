SELECT CAST(avg(CAST(round(CAST(discount AS DECIMAL(12,8)), 4) AS DECIMAL(5,4))) AS DOUBLE) AS average_discount
FROM {sales_lines}
