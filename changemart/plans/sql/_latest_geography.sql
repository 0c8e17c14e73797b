SELECT geography_key, country, region, city, postal_code, address, updated_at, is_deleted FROM (
  SELECT *, row_number() OVER (PARTITION BY geography_key
    ORDER BY updated_at DESC, is_deleted DESC, country ASC NULLS FIRST, region ASC NULLS FIRST, city ASC NULLS FIRST, postal_code ASC NULLS FIRST, address ASC NULLS FIRST) AS rn
  FROM dim_geography
) WHERE rn = 1
