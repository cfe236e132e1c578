WITH watched AS (
    SELECT point_id, local_ts, unnest(['heavy_rain', 'heat', 'gusts']) AS hazard,
        unnest([precipitation, apparent_temperature, wind_gusts_10m]) AS value,
        unnest([10, 40, 40]) AS threshold
    FROM hourly_readings
)
SELECT point_id, local_ts::DATE AS local_date, hazard, min(local_ts) AS first_ts,
    count(DISTINCT local_ts)::INT AS n_hours, max(value) AS peak
FROM watched WHERE isfinite(value) AND value >= threshold GROUP BY ALL
