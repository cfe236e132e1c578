SELECT * FROM finite_predictions WHERE province IS NOT NULL AND datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, province, datetime ORDER BY src_ord) = 1
