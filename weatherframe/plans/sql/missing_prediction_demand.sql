SELECT province, datetime, count(*) AS n_requests, count(DISTINCT caller_id) AS n_callers,
    min(received_at) AS first_asked_at, max(received_at) AS last_asked_at
FROM answer_prediction_requests JOIN prediction_requests USING (request_id)
WHERE reason IN ('not_found', 'not_ready') GROUP BY ALL
