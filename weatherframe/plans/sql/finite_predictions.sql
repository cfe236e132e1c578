SELECT src_ord, run_id, issued_at, province, datetime,
    CASE WHEN datetime SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):00:00'
        AND datetime NOT LIKE '0000%' THEN try_cast(datetime AS TIMESTAMP) END AS target_ts,
    CASE WHEN isfinite(COLUMNS('_(random_forest|linear_regression|gbt)$'))
        THEN COLUMNS('_(random_forest|linear_regression|gbt)$') END
FROM predictions_raw
