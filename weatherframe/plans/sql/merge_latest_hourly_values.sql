SELECT latitude, longitude, local_ts, fetch_id, endpoint,
    count(*) OVER (PARTITION BY latitude, longitude, local_ts) AS n_versions,
    temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation
FROM hourly_steps WHERE endpoint IN ('forecast', 'archive')
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude, local_ts ORDER BY fetched_at DESC, fetch_id DESC) = 1
