SELECT request_id, status, code, reason, api_used, interval_name, latitude, longitude, fetch_id,
    CASE WHEN reason = 'ok' THEN coalesce(records, []) END AS records
FROM weather_outcomes LEFT JOIN reply_records USING (fetch_id)
