SELECT fetch_id, local_ts, first_request_id, c.endpoint, c.interval_name, c.latitude, c.longitude,
    field_values
FROM fetch_weather_with_retries c JOIN block_steps USING (fetch_id)
