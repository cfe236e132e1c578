WITH windows AS (
    SELECT province, problem,
        time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM request_keys JOIN prediction_requests USING (request_id) WHERE province IS NOT NULL
)
SELECT province, window_start, count(*) AS n_requests, count(problem) AS n_invalid
FROM windows GROUP BY ALL
