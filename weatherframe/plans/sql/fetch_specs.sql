-- The calls that weather requests need. The struct `spec` is equal exactly for equal calls.
WITH typed AS (
    SELECT request_id, received_at, coalesce(api_type, 'forecast') AS api_used,
        if(api_type IN ('archive', 'air_quality'), api_type, 'forecast') AS endpoint,
        coalesce(interval_name, 'hourly') AS interval_name, c.latitude, c.longitude,
        if(r.start_date <> '' AND r.end_date <> '', r.start_date, NULL) AS start_date,
        if(r.start_date <> '' AND r.end_date <> '', r.end_date, NULL) AS end_date,
        try_cast(regexp_extract(r.forecast_days, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS forecast_days,
        try_cast(regexp_extract(r.past_days, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS past_days,
        r.forecast_days <> '' AS has_forecast_days, r.past_days <> '' AS has_past_days
    FROM weather_requests r JOIN default_request_coordinates c USING (request_id)
    WHERE route = 'weather'
)
SELECT * EXCLUDE (has_forecast_days, has_past_days), 'Asia/Bangkok' AS time_zone,
    CASE
        WHEN interval_name NOT IN ('daily', 'hourly', 'minutely_15', 'current') THEN 'bad_interval'
        WHEN has_forecast_days AND forecast_days IS NULL OR has_past_days AND past_days IS NULL
            THEN 'bad_day_count'
    END AS problem,
    struct_pack(endpoint, interval_name, latitude, longitude, start_date, end_date, forecast_days,
        past_days) AS spec
FROM typed
