SELECT fetched_at::DATE AS fetch_date, endpoint, count(*) AS n_attempts,
    count(*) FILTER (attempt > 1) AS n_retries,
    count(*) FILTER (payload IS NULL) AS n_failed,
    count(*) FILTER (payload IS NULL AND http_status IS NULL) AS n_no_reply,
    count(*) FILTER (attempt > 1 AND payload IS NOT NULL) AS n_recovered,
    count(*) FILTER (verdict <> 'ok') AS n_unusable,
    count(*) FILTER (verdict = 'ok') / count(*) AS usable_share
FROM attempts LEFT JOIN decode_weather_blocks USING (fetch_id) GROUP BY ALL
