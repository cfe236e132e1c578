WITH points AS (
    SELECT latitude, longitude, min(point_id) AS point_id FROM weather_points GROUP BY ALL
), errors AS (
    SELECT date_diff('microsecond', fetched_at, local_ts) // 86400000000 AS lead_days,
        unnest(['temperature_2m', 'relative_humidity_2m', 'wind_speed_10m', 'precipitation'])
            AS variable,
        unnest([f.temperature_2m - r.temperature_2m,
            f.relative_humidity_2m - r.relative_humidity_2m,
            f.wind_speed_10m - r.wind_speed_10m, f.precipitation - r.precipitation]) AS error
    FROM hourly_steps f
    JOIN points USING (latitude, longitude)
    JOIN settled_readings r USING (point_id, local_ts)
    WHERE endpoint = 'forecast' AND local_ts > fetched_at
)
SELECT variable, lead_days::INT AS lead_days, count(*) AS n_pairs, avg(abs(error)) AS mae,
    sqrt(avg(error ** 2)) AS rmse
FROM errors WHERE error IS NOT NULL GROUP BY ALL
