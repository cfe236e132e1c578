WITH cells AS (
    SELECT src_ord, count(*) - count(predicted) AS n_missing,
        count(*) FILTER (variable <> 'temperature_2m' AND predicted < 0
            OR variable = 'relative_humidity_2m' AND predicted > 100) AS n_impossible
    FROM measure_values GROUP BY src_ord
), ranked AS (
    SELECT *, province IS NOT NULL AND datetime IS NOT NULL
        AND src_ord > min(src_ord) OVER (PARTITION BY province, datetime) AS shadowed
    FROM finite_predictions
)
SELECT run_id, count(*) AS n_rows, count(*) - count(site_ord) AS n_bad_province,
    count(*) - count(target_ts) AS n_bad_datetime, count(*) FILTER (shadowed) AS n_shadowed,
    sum(n_missing)::BIGINT AS n_missing_values, sum(n_impossible)::BIGINT AS n_impossible_values
FROM ranked JOIN cells USING (src_ord) LEFT JOIN provinces USING (province) GROUP BY run_id
