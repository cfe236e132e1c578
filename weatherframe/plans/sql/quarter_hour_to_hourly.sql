SELECT fetch_id, date_trunc('hour', local_ts) AS hour_start, count(*)::INT AS n_steps,
    avg(temperature_2m) AS temperature_2m, sum(precipitation) AS precipitation,
    sum(sunshine_duration) AS sunshine_duration, max(wind_gusts_10m) AS wind_gusts_10m,
    sum(shortwave_radiation * step_s / 3600) AS solar_wh_m2
FROM minutely_15_steps GROUP BY ALL
