SELECT point_id, local_ts,
    round(sum(precipitation) OVER one_day, 6) AS rain_24h,
    (count(precipitation) OVER one_day)::INT AS n_24h,
    round(sum(precipitation) OVER three_days, 6) AS rain_72h,
    (count(precipitation) OVER three_days)::INT AS n_72h
FROM settled_readings
WINDOW one_day AS (PARTITION BY point_id ORDER BY local_ts RANGE INTERVAL 23 HOUR PRECEDING),
    three_days AS (PARTITION BY point_id ORDER BY local_ts RANGE INTERVAL 71 HOUR PRECEDING)
