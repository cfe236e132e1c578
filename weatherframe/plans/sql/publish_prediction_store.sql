SELECT province, datetime, target_ts::DATE AS target_date, src_ord, run_id,
    COLUMNS('_(random_forest|linear_regression|gbt)$')
FROM served_predictions
