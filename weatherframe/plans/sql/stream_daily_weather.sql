SELECT point_id, local_date, n_hours, temperature_2m_max, temperature_2m_min, precipitation_sum
FROM hourly_to_daily_rollup
