SELECT DISTINCT request_id, coalesce(interval_name, 'hourly') AS interval_name,
    unnest(string_split(fields_input, ',')) AS field_name
FROM weather_requests
