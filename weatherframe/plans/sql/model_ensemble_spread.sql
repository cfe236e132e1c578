SELECT province, datetime, variable, count(predicted)::INT AS n_models,
    if(abs(avg(predicted)) <= 1e-9, 0, avg(predicted)) AS ensemble_mean,
    median(predicted) AS ensemble_median, max(predicted) - min(predicted) AS spread,
    first(model ORDER BY predicted DESC, model_no) FILTER (predicted IS NOT NULL) AS highest_model
FROM served_predictions JOIN measure_values USING (src_ord) GROUP BY ALL
