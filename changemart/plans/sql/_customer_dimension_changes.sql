-- :run_at stands for the time of the load; without geography_key, whose case folding SQL cannot state.
WITH changed AS (
  SELECT natural_key AS id FROM {changed_dimension_keys} WHERE entity = 'customer'
), stored AS (
  SELECT * FROM {_latest_customer}
  QUALIFY row_number() OVER (PARTITION BY customer_alternate_key
                             ORDER BY updated_at DESC, (end_date IS NULL) DESC, customer_key DESC) = 1
), keys AS (SELECT * FROM {assign_surrogate_keys} WHERE entity = 'customer')
SELECT k.surrogate_key AS customer_key, c.id AS customer_alternate_key, p.company_name, p.contact_name, p.contact_title,
       p.phone, p.fax, coalesce(d.start_date, p.source_timestamp) AS start_date, CAST(NULL AS TIMESTAMPTZ) AS end_date,
       coalesce(p.source_timestamp, :run_at) AS updated_at, CAST(0 AS TINYINT) AS is_deleted
FROM changed c JOIN {customers_current} p ON p.customer_id = c.id
JOIN keys k ON k.natural_key = c.id
LEFT JOIN stored d ON d.customer_alternate_key = c.id
UNION ALL
SELECT d.* EXCLUDE (geography_key) REPLACE (:run_at AS end_date, :run_at AS updated_at, CAST(1 AS TINYINT) AS is_deleted)
FROM changed c JOIN stored d ON d.customer_alternate_key = c.id
WHERE c.id NOT IN (SELECT customer_id FROM {customers_current} WHERE customer_id IS NOT NULL)
