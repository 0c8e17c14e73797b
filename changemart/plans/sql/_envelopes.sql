SELECT *, json_extract_string(envelope, '$.op') AS op
FROM (
  SELECT *, CASE WHEN json_exists(parsed, '$.payload') THEN json_extract(parsed, '$.payload') ELSE parsed END AS envelope
  FROM {_raw_records}
)
