WITH compared AS (
    SELECT point_id, local_ts, temperature_2m, count(*) OVER peers AS n_peers,
        avg(temperature_2m) OVER peers AS normal,
        if(count(DISTINCT temperature_2m) OVER peers > 1,
            stddev_samp(temperature_2m) OVER peers, NULL) AS deviation
    FROM settled_readings WHERE temperature_2m IS NOT NULL
    WINDOW peers AS (PARTITION BY point_id, hour(local_ts))
)
SELECT * EXCLUDE (deviation),
    if(abs(temperature_2m - normal) <= 1e-9, 0, temperature_2m - normal) AS anomaly,
    anomaly / deviation AS z_score
FROM compared
