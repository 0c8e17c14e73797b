SELECT * FROM {_latest_product} WHERE is_deleted = 0 AND end_date IS NULL
