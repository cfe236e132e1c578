WITH totals AS (
    SELECT province, local_date, point_id, round(sum(precipitation), 6) AS total_mm
    FROM settled_readings WHERE province IS NOT NULL GROUP BY ALL
)
SELECT province, local_date,
    (row_number() OVER (PARTITION BY province, local_date ORDER BY total_mm DESC, point_id))::INT
        AS place,
    point_id, total_mm
FROM totals WHERE total_mm > 0 QUALIFY place <= 3
