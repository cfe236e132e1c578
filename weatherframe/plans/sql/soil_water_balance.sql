WITH RECURSIVE flows AS MATERIALIZED (
    SELECT point_id, local_date,
        row_number() OVER (PARTITION BY point_id ORDER BY local_ts) AS turn,
        coalesce(precipitation, 0) - coalesce(et0_fao_evapotranspiration, 0) AS net
    FROM settled_readings
), levels AS (
    SELECT *, 20 + net AS level FROM flows WHERE turn = 1
    UNION ALL
    SELECT f.*, least(greatest(level, 0), 40) + f.net
    FROM levels l JOIN flows f ON f.point_id = l.point_id AND f.turn = l.turn + 1
)
SELECT point_id, local_date, round(least(greatest(arg_max(level, turn), 0), 40), 6) AS store_mm,
    round(sum(greatest(level - 40, 0)), 6) AS runoff_mm,
    round(sum(greatest(-level, 0)), 6) AS deficit_mm
FROM levels GROUP BY ALL
