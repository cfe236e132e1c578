WITH claims AS (
    SELECT report_id, run_id, variable, model,
        if(json_valid(json_text), json_text, '{}') -> ('/' || variable || '/' || model || '/RMSE')
            AS claim
    FROM variables_and_models, model_reports
), measured AS (
    SELECT run_id, variable, model, count(*) AS n, sqrt(avg(error ** 2)) AS measured_rmse
    FROM run_pairs GROUP BY ALL
)
SELECT report_id, variable, model, run_id, claim::DOUBLE AS reported_rmse,
    coalesce(n, 0) AS n_pairs, measured_rmse, measured_rmse / nullif(reported_rmse, 0) AS ratio
FROM claims LEFT JOIN measured USING (run_id, variable, model)
WHERE json_type(claim) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
