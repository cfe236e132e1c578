WITH matched AS (
    SELECT s.*, fetch_id
    FROM fetch_specs s
    LEFT JOIN distinct_calls c ON s.spec IS NOT DISTINCT FROM c.spec AND problem IS NULL
    LEFT JOIN fetch_weather_with_retries USING (first_request_id)
)
SELECT request_id, status, code, reason, api_used, m.interval_name, latitude, longitude, fetch_id,
    CASE WHEN reason = 'ok' THEN coalesce(records, []) END AS records
FROM matched m
LEFT JOIN decode_weather_blocks USING (fetch_id)
LEFT JOIN reply_records USING (fetch_id)
JOIN outcome_codes ON reason = coalesce(problem, CASE
    WHEN m.fetch_id IS NULL THEN 'fetch_failed' WHEN verdict = 'ok' THEN 'ok' ELSE 'bad_block' END)
