SELECT fetch_id, local_ts, local_ts::TEXT AS date_text,
    * EXCLUDE (fetch_id, local_ts, local_date, fetched_at, endpoint, start_s, step_s)
FROM current_steps
