SELECT point_id, local_ts, local_ts::DATE AS local_date, reading_id, province, landed_at,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (point_id, local_ts, reading_id, province, landed_at)))
        THEN COLUMNS(* EXCLUDE (point_id, local_ts, reading_id, province, landed_at)) END
FROM hourly_readings
QUALIFY row_number() OVER (
    PARTITION BY point_id, local_ts ORDER BY landed_at DESC, reading_id DESC) = 1
