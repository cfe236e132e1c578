WITH outcomes AS (
    SELECT received_at::DATE AS request_date, 'predict' AS route, reason, code
    FROM answer_prediction_requests JOIN prediction_requests USING (request_id)
    UNION ALL
    SELECT received_at::DATE, 'weather', reason, code FROM weather_outcomes
), counts AS (
    SELECT *, count(*) AS n_requests FROM outcomes GROUP BY ALL
)
SELECT *, n_requests / sum(n_requests) OVER (PARTITION BY request_date, route) AS share FROM counts
