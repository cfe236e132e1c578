WITH wet AS (
    SELECT *, local_ts - lag(local_ts) OVER (PARTITION BY point_id ORDER BY local_ts) AS pause
    FROM settled_readings WHERE precipitation >= 0.1
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 3 HOUR)
        OVER (PARTITION BY point_id ORDER BY local_ts) AS spell
    FROM wet
)
SELECT point_id, min(local_ts) AS first_ts, max(local_ts) AS last_ts,
    count(*)::INT AS n_wet_hours, sum(precipitation) AS total_mm, max(precipitation) AS peak_mm,
    first(local_ts ORDER BY precipitation DESC, local_ts) AS peak_ts
FROM numbered GROUP BY point_id, spell
