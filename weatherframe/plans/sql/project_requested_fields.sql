SELECT request_id, local_ts, field_name,
    field_values[list_position(fields, field_name)] AS field_value
FROM named_fields
JOIN field_catalog USING (interval_name)
JOIN weather_outcomes USING (request_id)
JOIN block_steps USING (fetch_id)
WHERE list_contains(fields, field_name)
