SELECT province, datetime, run_id, lag(run_id) OVER runs AS previous_run_id,
    date_diff('microsecond', lag(issued_at) OVER runs, issued_at) / 3.6e9 AS hours_apart,
    COLUMNS('(.*_(?:random_forest|linear_regression|gbt))$')
        - lag(COLUMNS('(.*_(?:random_forest|linear_regression|gbt))$')) OVER runs AS "\1_change"
FROM run_predictions
WINDOW runs AS (PARTITION BY province, datetime ORDER BY issued_at, run_id)
QUALIFY previous_run_id IS NOT NULL
