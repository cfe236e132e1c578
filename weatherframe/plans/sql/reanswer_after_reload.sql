WITH waiting AS (
    SELECT request_id, province, datetime FROM answer_prediction_requests
    WHERE reason IN ('not_found', 'not_ready')
)
SELECT request_id, code, reason, province, datetime, file_id,
    COLUMNS('_(random_forest|linear_regression|gbt)$')
FROM waiting
LEFT JOIN merge_prediction_deliveries USING (province, datetime)
JOIN outcome_codes ON reason = CASE
    WHEN outcome IS NOT NULL THEN 'ok'
    WHEN (SELECT count(*) FROM merge_prediction_deliveries) = 0 THEN 'not_ready'
    ELSE 'not_found' END
