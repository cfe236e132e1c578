WITH islands AS (
    SELECT *, epoch(local_ts) / 3600
        - row_number() OVER (PARTITION BY point_id, temperature_2m ORDER BY local_ts) AS island
    FROM settled_readings
), compared AS (
    SELECT r.*, round(r.temperature_2m - a.temperature_2m, 6) AS over_before,
        round(r.temperature_2m - b.temperature_2m, 6) AS over_after,
        count(r.temperature_2m) OVER (PARTITION BY r.point_id, r.temperature_2m, island) AS n_equal
    FROM islands r
    LEFT JOIN settled_readings a
        ON a.point_id = r.point_id AND a.local_ts = r.local_ts - INTERVAL 1 HOUR
    LEFT JOIN settled_readings b
        ON b.point_id = r.point_id AND b.local_ts = r.local_ts + INTERVAL 1 HOUR
), flaws AS (
    SELECT point_id, local_ts, unnest([
        CASE WHEN relative_humidity_2m NOT BETWEEN 0 AND 100 THEN 'humidity_range' END,
        CASE WHEN precipitation < 0 THEN 'negative_precipitation' END,
        CASE WHEN over_before > 8 AND over_after > 8 OR over_before < -8 AND over_after < -8
            THEN 'temperature_spike' END,
        CASE WHEN n_equal >= 6 THEN 'temperature_stuck' END]) AS flaw, reading_id
    FROM compared
)
SELECT * FROM flaws WHERE flaw IS NOT NULL
