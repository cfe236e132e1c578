WITH newest AS (
    SELECT spec, fetch_id,
        date_diff('microsecond', fetched_at, TIMESTAMP '2026-05-03 12:00:00') / 1e6 AS age_s
    FROM attempts WHERE payload IS NOT NULL AND age_s >= 0
    QUALIFY row_number() OVER (PARTITION BY spec ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT first_request_id, unnest(c.spec),
    CASE WHEN age_s < 3600 THEN 'fresh' WHEN age_s >= 3600 THEN 'expired' ELSE 'missing' END
        AS cache_state,
    fetch_id, age_s
FROM distinct_calls c LEFT JOIN newest n ON c.spec IS NOT DISTINCT FROM n.spec
