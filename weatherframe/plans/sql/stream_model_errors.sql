WITH observations AS (
    UNPIVOT (SELECT *, local_ts::TEXT AS datetime FROM settled_readings)
    ON temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation
    INTO NAME variable VALUE observed
)
SELECT local_date, variable, model, count(*) AS n_pairs, avg(abs(predicted - observed)) AS mae,
    sqrt(avg((predicted - observed) ** 2)) AS rmse
FROM observations
JOIN served_predictions USING (province, datetime)
JOIN measure_values USING (src_ord, variable)
WHERE predicted IS NOT NULL GROUP BY ALL
