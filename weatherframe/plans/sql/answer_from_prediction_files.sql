WITH firsts AS (
    SELECT * FROM load_prediction_files
    QUALIFY row_number() OVER (PARTITION BY province, datetime ORDER BY file_id, line_no) = 1
)
SELECT request_id, status, code, reason, province, datetime, file_id, line_no,
    COLUMNS('_(random_forest|linear_regression|gbt)$')
FROM request_keys
LEFT JOIN firsts USING (province, datetime)
JOIN outcome_codes ON reason = coalesce(problem, CASE
    WHEN (SELECT count(*) FROM firsts) = 0 THEN 'not_ready'
    WHEN file_id IS NULL THEN 'not_found'
    ELSE 'ok' END)
