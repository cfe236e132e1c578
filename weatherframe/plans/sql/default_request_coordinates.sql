WITH typed AS (
    SELECT 'predict' AS route, request_id, latitude, longitude FROM prediction_requests
    UNION ALL
    SELECT 'weather', request_id, latitude, longitude FROM weather_requests
), parsed AS (
    SELECT route, request_id, list_transform([latitude, longitude], lambda text: CASE
        WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN coalesce(try_cast(trim(text, ' ') AS DOUBLE), 'inf'::DOUBLE)
        WHEN regexp_full_match(text, '(?i) *[+-]?(nan|inf|infinity) *') THEN 'nan'::DOUBLE
    END) AS numbers
    FROM typed
)
SELECT route, request_id,
    CASE WHEN numbers[1] IS NULL THEN 10.7626 WHEN isfinite(numbers[1]) THEN numbers[1] END
        AS latitude,
    CASE WHEN numbers[2] IS NULL THEN 106.6602 WHEN isfinite(numbers[2]) THEN numbers[2] END
        AS longitude,
    numbers[1] IS NULL AS latitude_defaulted,
    numbers[2] IS NULL AS longitude_defaulted
FROM parsed
