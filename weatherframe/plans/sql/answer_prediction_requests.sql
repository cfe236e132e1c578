SELECT request_id, status, code, reason, province, datetime,
    COLUMNS('_(random_forest|linear_regression|gbt)$')
FROM request_keys
LEFT JOIN served_predictions USING (province, datetime)
JOIN outcome_codes ON reason = coalesce(problem, CASE
    WHEN (SELECT count(*) FROM predictions_raw) = 0 THEN 'not_ready'
    WHEN src_ord IS NULL THEN 'not_found'
    ELSE 'ok' END)
