SELECT customer_key, customer_alternate_key, geography_key, company_name, contact_name, contact_title, phone, fax, start_date, end_date, updated_at, is_deleted FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_key
    ORDER BY updated_at DESC, is_deleted DESC, (end_date IS NULL) DESC, customer_alternate_key ASC NULLS FIRST, geography_key ASC NULLS FIRST, company_name ASC NULLS FIRST, contact_name ASC NULLS FIRST, contact_title ASC NULLS FIRST, phone ASC NULLS FIRST, fax ASC NULLS FIRST, start_date ASC NULLS FIRST) AS rn
  FROM dim_customer
) WHERE rn = 1
