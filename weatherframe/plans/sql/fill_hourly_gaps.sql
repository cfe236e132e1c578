WITH spans AS (
    SELECT point_id, generate_series(min(local_ts), max(local_ts), INTERVAL 1 HOUR) AS hours
    FROM settled_readings GROUP BY point_id
), cells AS (
    SELECT point_id, local_ts, reading_id IS NOT NULL AS has_reading, precipitation,
        epoch(local_ts) / 3600 AS hour, unnest([1, 2, 3]) AS place,
        unnest([temperature_2m, relative_humidity_2m, wind_speed_10m]) AS value
    FROM (SELECT point_id, unnest(hours) AS local_ts FROM spans)
    LEFT JOIN settled_readings USING (point_id, local_ts)
), anchored AS (
    SELECT *, if(value IS NULL, NULL, [hour, value]) AS known,
        last_value(known IGNORE NULLS) OVER (PARTITION BY point_id, place ORDER BY hour) AS a,
        last_value(known IGNORE NULLS) OVER (PARTITION BY point_id, place ORDER BY hour DESC) AS b
    FROM cells
), filled AS (
    SELECT *, coalesce(value, CASE WHEN b[1] - a[1] <= 6
        THEN a[2] + (b[2] - a[2]) * (hour - a[1]) / (b[1] - a[1]) END) AS result
    FROM anchored
)
SELECT point_id, local_ts, has_reading, max(result) FILTER (place = 1) AS temperature_2m,
    max(result) FILTER (place = 2) AS relative_humidity_2m,
    max(result) FILTER (place = 3) AS wind_speed_10m, precipitation,
    (count(result) - count(value))::INT AS n_filled
FROM filled GROUP BY ALL
