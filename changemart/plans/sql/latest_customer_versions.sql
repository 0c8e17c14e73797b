SELECT * FROM {_latest_customer}
