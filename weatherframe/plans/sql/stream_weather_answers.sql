SELECT request_id, status, code, reason, fetch_id, n_steps::INT AS n_records FROM weather_outcomes
