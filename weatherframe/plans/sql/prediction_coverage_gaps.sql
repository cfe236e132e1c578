WITH covered AS (
    SELECT province, target_ts FROM finite_predictions JOIN provinces USING (province)
), span AS (
    SELECT generate_series(min(target_ts), max(target_ts), INTERVAL 1 HOUR) AS hours FROM covered
), missing AS (
    SELECT province, unnest((SELECT hours FROM span)) AS hour FROM provinces
    EXCEPT SELECT * FROM covered
), numbered AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY province ORDER BY hour)) AS gap
    FROM missing
)
SELECT province, min(hour) AS gap_start, max(hour) AS gap_end, count(*) AS n_hours
FROM numbered GROUP BY province, gap
