WITH matched AS (
    SELECT s.*, a.fetch_id
    FROM fetch_specs s LEFT JOIN attempts a ON s.spec IS NOT DISTINCT FROM a.spec
        AND problem IS NULL AND payload IS NOT NULL
        AND fetched_at <= received_at AND received_at < fetched_at + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT m.*, status, code, reason, n_steps
FROM matched m
LEFT JOIN decode_weather_blocks USING (fetch_id)
JOIN outcome_codes ON reason = coalesce(problem, CASE
    WHEN m.fetch_id IS NULL THEN 'fetch_failed' WHEN verdict = 'ok' THEN 'ok' ELSE 'bad_block' END)
