WITH winds AS (
    SELECT *, wind_speed_10m * sin(radians(wind_direction_10m)) AS east,
        wind_speed_10m * cos(radians(wind_direction_10m)) AS north
    FROM settled_readings
)
SELECT point_id, local_date, count(*)::INT AS n_hours, max(weather_code) AS weather_code,
    max(temperature_2m) AS temperature_2m_max, min(temperature_2m) AS temperature_2m_min,
    max(apparent_temperature) AS apparent_temperature_max,
    min(apparent_temperature) AS apparent_temperature_min,
    round(sum(precipitation), 6) AS precipitation_sum, round(sum(rain), 6) AS rain_sum,
    round(sum(showers), 6) AS showers_sum,
    (count(*) FILTER (precipitation > 0))::INT AS precipitation_hours,
    max(wind_speed_10m) AS wind_speed_10m_max, max(wind_gusts_10m) AS wind_gusts_10m_max,
    CASE WHEN sqrt(sum(east) ** 2 + sum(north) ** 2) >= 1e-6
        THEN round((degrees(atan2(sum(east), sum(north))) + 360) % 360, 6) % 360
    END AS wind_direction_10m_dominant,
    round(sum(et0_fao_evapotranspiration), 6) AS et0_fao_evapotranspiration
FROM winds GROUP BY point_id, local_date
