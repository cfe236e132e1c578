SELECT variable, model, count(error) AS n_pairs, sqrt(avg(error ** 2)) AS rmse,
    avg(error ** 2) AS mse, avg(abs(error)) AS mae,
    CASE WHEN var_pop(observed) >= 1e-12 THEN 1 - avg(error ** 2) / var_pop(observed) END AS r2
FROM variables_and_models LEFT JOIN served_pairs USING (variable, model) GROUP BY ALL
