WITH observations AS (
    UNPIVOT (SELECT * FROM province_hourly_weather)
    ON temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation
    INTO NAME variable VALUE observed
)
SELECT src_ord, run_id, issued_at, province, local_ts, variable, model, model_no, predicted,
    observed, predicted - observed AS error
FROM run_predictions
JOIN measure_values USING (src_ord)
JOIN observations USING (province, datetime, variable)
WHERE predicted IS NOT NULL
