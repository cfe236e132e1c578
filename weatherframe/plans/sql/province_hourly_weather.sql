SELECT province, local_ts, local_ts::TEXT AS datetime, count(*) AS n_points,
    avg(temperature_2m) AS temperature_2m, avg(relative_humidity_2m) AS relative_humidity_2m,
    avg(wind_speed_10m) AS wind_speed_10m, avg(precipitation) AS precipitation
FROM settled_readings WHERE province IS NOT NULL GROUP BY province, local_ts
