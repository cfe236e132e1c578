WITH taken AS (
    SELECT d.province, local_ts, temperature_2m, round(distance_km, 6) AS km
    FROM settled_readings
    JOIN weather_points USING (point_id)
    JOIN site_distances d USING (latitude, longitude)
    WHERE temperature_2m IS NOT NULL AND km <= 100
    QUALIFY row_number() OVER (PARTITION BY d.province, local_ts ORDER BY km, point_id) <= 4
)
SELECT province, local_ts, count(*)::INT AS n_used, min(km) AS nearest_km,
    sum(temperature_2m / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS temperature_2m
FROM taken GROUP BY ALL
