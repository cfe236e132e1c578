WITH hours AS (
    SELECT point_id, local_ts, bool_or(is_reading) AS is_stored FROM (
        SELECT point_id, local_ts, true AS is_reading FROM hourly_readings
        UNION ALL
        SELECT point_id, local_ts, false
        FROM block_steps JOIN weather_points USING (latitude, longitude)
        WHERE endpoint = 'archive' AND interval_name = 'hourly'
            AND local_ts = date_trunc('hour', local_ts))
    GROUP BY ALL
), days AS (
    SELECT p.point_id, day::DATE AS day, count(local_ts) = 24 AS is_complete,
        count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_filled
    FROM weather_points p
    CROSS JOIN generate_series(DATE '2026-03-01', DATE '2026-05-09', INTERVAL 1 DAY) AS dates(day)
    LEFT JOIN hours h ON h.point_id = p.point_id AND local_ts::DATE = day::DATE
    GROUP BY 1, 2
), numbered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY point_id, is_complete ORDER BY day))::INT AS run
    FROM days
)
SELECT point_id, min(day) AS start_date, max(day) AS end_date, is_complete,
    sum(n_stored)::INT AS n_stored, sum(n_filled)::INT AS n_filled,
    sum(24 - n_stored - n_filled)::INT AS n_missing
FROM numbered GROUP BY point_id, is_complete, run
