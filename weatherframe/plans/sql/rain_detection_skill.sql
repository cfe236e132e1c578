WITH hours AS (
    SELECT province, model, round(predicted, 6) >= 0.1 AS said, round(observed, 6) >= 0.1 AS fell
    FROM served_pairs WHERE variable = 'precipitation'
)
SELECT province, model, count(*) FILTER (said AND fell) AS hits,
    count(*) FILTER (fell AND NOT said) AS misses,
    count(*) FILTER (said AND NOT fell) AS false_alarms,
    count(*) FILTER (NOT said AND NOT fell) AS correct_dry,
    hits / nullif(hits + misses, 0) AS detection_rate,
    false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio,
    hits / nullif(hits + misses + false_alarms, 0) AS threat_score
FROM hours GROUP BY province, model
