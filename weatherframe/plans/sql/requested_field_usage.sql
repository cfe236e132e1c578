WITH entries AS (
    SELECT interval_name, unnest(fields) AS field_name FROM field_catalog
), totals AS (
    SELECT coalesce(interval_name, 'hourly') AS interval_name, count(*) AS n_requests,
        count(*) FILTER (coalesce(fields_input, '') = '') AS n_whole
    FROM weather_requests GROUP BY 1
)
SELECT interval_name, field_name, count(request_id) AS n_named,
    coalesce(max(n_whole), 0) AS n_implied, (n_named + n_implied) / max(n_requests) AS share
FROM entries
LEFT JOIN named_fields USING (interval_name, field_name)
LEFT JOIN totals USING (interval_name)
GROUP BY interval_name, field_name
