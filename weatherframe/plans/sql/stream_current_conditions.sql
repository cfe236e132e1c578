SELECT latitude, longitude, fetch_id, local_ts, weather_code,
    temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation
FROM current_steps
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude ORDER BY start_s DESC, fetched_at DESC, fetch_id DESC) = 1
