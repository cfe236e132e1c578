WITH counted AS (
    SELECT province, file_id, delivered_at, try_cast(datetime AS TIMESTAMP) AS hour
    FROM load_prediction_files JOIN prediction_files USING (file_id) JOIN provinces USING (province)
    WHERE datetime SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):00:00' AND year(hour) >= 1
)
SELECT province, count(DISTINCT file_id) AS n_files, count(DISTINCT hour) AS n_hours,
    min(hour) AS first_hour, max(hour) AS last_hour, max(delivered_at) AS last_delivered_at
FROM counted GROUP BY province
