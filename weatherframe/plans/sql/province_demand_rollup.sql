WITH placed AS (
    SELECT province, received_at::DATE AS request_date, reason, code, distance_km
    FROM answer_prediction_requests
    JOIN nearest_province USING (request_id, province)
    JOIN prediction_requests USING (request_id)
)
SELECT ['province_day', 'province', 'day', 'total'][grouping(province, request_date) + 1] AS grain,
    province, request_date, count(*) AS n_requests, count(*) FILTER (reason = 'ok') AS n_ok,
    count(*) FILTER (reason = 'not_found') AS n_not_found,
    count(*) FILTER (code = 400) AS n_invalid,
    avg(distance_km) AS mean_distance_km, max(distance_km) AS max_distance_km
FROM placed GROUP BY CUBE (province, request_date) HAVING count(*) > 0
