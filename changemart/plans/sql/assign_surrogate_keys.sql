WITH lc AS (
  SELECT customer_alternate_key, customer_key FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_alternate_key
                                 ORDER BY updated_at DESC, (end_date IS NULL) DESC, customer_key DESC) AS rn
    FROM {_latest_customer} WHERE customer_alternate_key IS NOT NULL) WHERE rn = 1
), lp AS (
  SELECT product_alternate_key, product_key FROM (
    SELECT *, row_number() OVER (PARTITION BY product_alternate_key
                                 ORDER BY (end_date IS NULL) DESC, updated_at DESC, product_key DESC) AS rn
    FROM {_latest_product} WHERE product_alternate_key IS NOT NULL) WHERE rn = 1
), members AS (
  SELECT DISTINCT 'customer' AS entity, customer_id AS natural_key FROM {customers_current} WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'product', CAST(CAST(product_id AS BIGINT) AS VARCHAR) FROM {products_current} WHERE product_id IS NOT NULL
)
SELECT m.entity, m.natural_key,
       coalesce(CASE WHEN m.entity = 'customer' THEN lc.customer_key ELSE lp.product_key END,
                CAST(('0x' || substr(sha256(m.entity || ':' || m.natural_key), 1, 15)) AS BIGINT) + 4611686018427387904)
         AS surrogate_key,
       (CASE WHEN m.entity = 'customer' THEN lc.customer_key ELSE lp.product_key END) IS NULL AS is_new
FROM members m
LEFT JOIN lc ON m.entity = 'customer' AND lc.customer_alternate_key = m.natural_key
LEFT JOIN lp ON m.entity = 'product' AND CAST(lp.product_alternate_key AS VARCHAR) = m.natural_key
