SELECT topic, "partition", "offset", "timestamp",
       decode(key) AS key_text, decode(value) AS value_text,
       value IS NULL AS is_tombstone,
       CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN CAST(decode(value) AS JSON) END AS parsed
FROM cdc_messages
