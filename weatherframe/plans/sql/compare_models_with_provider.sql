WITH provided AS (
    UNPIVOT (
        SELECT *, local_ts::TEXT AS datetime
        FROM merge_latest_hourly_values JOIN nearest_sites USING (latitude, longitude))
    ON temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation
    INTO NAME variable VALUE value
)
SELECT province, variable, model, count(*) AS n_pairs, avg(predicted) AS model_mean,
    avg(value) AS provider_mean, avg(abs(predicted - value)) AS mean_abs_difference
FROM provided
JOIN served_predictions USING (province, datetime)
JOIN measure_values USING (src_ord, variable)
WHERE predicted IS NOT NULL GROUP BY ALL
