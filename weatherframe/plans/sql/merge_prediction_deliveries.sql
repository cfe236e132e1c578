WITH versions AS (
    SELECT * FROM served_predictions
    UNION ALL BY NAME
    SELECT l.*, delivered_at FROM load_prediction_files l JOIN prediction_files USING (file_id)
    WHERE province IS NOT NULL AND datetime IS NOT NULL
)
SELECT province, datetime,
    CASE
        WHEN file_id IS NULL THEN 'kept'
        WHEN count(src_ord) OVER (PARTITION BY province, datetime) > 0 THEN 'updated'
        ELSE 'inserted'
    END AS outcome,
    file_id, COLUMNS('_(random_forest|linear_regression|gbt)$')
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY province, datetime
    ORDER BY delivered_at DESC NULLS LAST, file_id DESC, line_no) = 1
