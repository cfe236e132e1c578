SELECT DISTINCT *, struct_pack(endpoint, interval_name, latitude, longitude, start_date, end_date,
    forecast_days, past_days) AS spec
FROM weather_payloads
