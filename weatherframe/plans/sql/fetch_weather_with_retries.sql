WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY spec ORDER BY fetched_at, fetch_id) AS try_no
    FROM attempts
), endings AS (
    SELECT * FROM tries
    WHERE try_no <= 6 AND (payload IS NOT NULL OR http_status BETWEEN 400 AND 499)
    QUALIFY try_no = min(try_no) OVER (PARTITION BY spec)
)
SELECT first_request_id, unnest(c.spec), n_requests, coalesce(try_no, 6)::INT AS n_tries,
    if(payload IS NULL, 'fetch_failed', 'fetched') AS outcome,
    if(payload IS NULL, NULL, fetch_id) AS fetch_id, length(payload) AS payload_chars
FROM distinct_calls c LEFT JOIN endings e ON c.spec IS NOT DISTINCT FROM e.spec
