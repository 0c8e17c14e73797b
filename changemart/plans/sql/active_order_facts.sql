SELECT * FROM {_latest_fact} WHERE is_deleted = 0
