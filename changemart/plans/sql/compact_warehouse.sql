SELECT * FROM {_latest_fact}
