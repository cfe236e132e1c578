SELECT fetch_id, local_ts, local_date,
    * EXCLUDE (fetch_id, local_ts, local_date, fetched_at, endpoint, start_s, step_s)
FROM daily_steps
