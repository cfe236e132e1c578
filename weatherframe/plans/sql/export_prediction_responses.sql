WITH firsts AS (
    SELECT * FROM nested_predictions SEMI JOIN served_predictions USING (src_ord)
)
SELECT request_id, status, code, reason,
    CASE WHEN reason = 'ok' THEN struct_pack(
        datetime, province, temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation)
    END AS data,
    {'client_request': {
        'latitude': l.latitude, 'longitude': l.longitude,
        'date_input': date_input, 'hour_input': hour_input,
        'fields_requested': coalesce(fields_input, 'all'), 'province_matched': province},
     'looked_up': CASE WHEN reason IN ('ok', 'not_found', 'not_ready')
        THEN struct_pack(province, datetime) END} AS meta
FROM answer_prediction_requests
JOIN prediction_requests USING (request_id)
JOIN request_locations l USING (request_id)
LEFT JOIN firsts USING (province, datetime)
