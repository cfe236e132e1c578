WITH hot AS (
    SELECT point_id, local_date, max(temperature_2m) AS high,
        local_date - (row_number() OVER (PARTITION BY point_id ORDER BY local_date))::INT AS wave
    FROM settled_readings GROUP BY point_id, local_date HAVING high >= 35
)
SELECT point_id, min(local_date) AS first_date, max(local_date) AS last_date,
    count(*)::INT AS n_days, max(high) AS peak_temperature,
    first(local_date ORDER BY high DESC, local_date) AS peak_date
FROM hot GROUP BY point_id, wave HAVING count(*) >= 3
