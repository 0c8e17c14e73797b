SELECT * FROM {_latest_customer} WHERE is_deleted = 0
