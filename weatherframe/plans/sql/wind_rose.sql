WITH sectors AS (
    SELECT province, wind_speed_10m, if(wind_speed_10m < 2, 'calm',
        ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N']
        [floor(((wind_direction_10m % 360 + 360) % 360 + 22.5) / 45)::INT + 1]) AS sector
    FROM settled_readings
    WHERE province IS NOT NULL AND wind_speed_10m + wind_direction_10m IS NOT NULL
)
SELECT province, sector, count(*) AS n_readings,
    count(*) / sum(count(*)) OVER (PARTITION BY province) AS share,
    avg(wind_speed_10m) AS mean_speed, max(wind_speed_10m) AS max_speed
FROM sectors GROUP BY province, sector
