WITH hours AS (
    SELECT *, regexp_extract(hour_input, '[0-9]+') AS digits,
        CASE WHEN try_cast(digits AS DOUBLE) <= 23 THEN digits::DOUBLE::INT END AS target_hour
    FROM prediction_requests JOIN normalize_request_dates USING (request_id)
)
SELECT request_id, target_hour, (target_date + to_hours(target_hour))::TEXT AS datetime,
    CASE
        WHEN coalesce(date_input, '') = '' OR hour_input IS NULL THEN 'missing_param'
        WHEN target_date IS NULL THEN 'bad_date'
        WHEN digits = '' THEN 'bad_hour'
        WHEN target_hour IS NULL THEN 'hour_out_of_range'
    END AS problem
FROM hours
