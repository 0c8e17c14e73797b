SELECT CAST(sum(quantity) AS BIGINT) AS units FROM {sales_lines}
