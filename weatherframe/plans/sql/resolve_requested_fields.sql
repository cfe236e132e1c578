WITH asked AS (
    SELECT request_id, coalesce(interval_name, 'hourly') AS interval_name, fields_input
    FROM weather_requests
)
SELECT request_id, interval_name, fields IS NOT NULL AS known_interval,
    len(fields)::INT AS n_catalog,
    CASE WHEN known_interval THEN coalesce(string_split(nullif(fields_input, ''), ','), fields) END
        AS requested_fields,
    len(list_filter(requested_fields, lambda name: NOT list_contains(fields, name)))::INT
        AS n_unknown
FROM asked LEFT JOIN field_catalog USING (interval_name)
