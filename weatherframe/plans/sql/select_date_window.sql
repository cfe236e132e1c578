SELECT window_name, point_id, local_ts,
    temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation
FROM settled_readings JOIN (VALUES
    ('absolute', DATE '2026-04-29', DATE '2026-05-04'),
    ('relative', DATE '2026-05-04', DATE '2026-05-06'),
    ('open_ended', DATE '2026-05-06', DATE 'infinity')
) AS windows(window_name, first_day, last_day) ON local_date BETWEEN first_day AND last_day
