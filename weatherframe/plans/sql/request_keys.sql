SELECT request_id, province, datetime,
    CASE WHEN province IS NULL THEN 'bad_coordinate' ELSE problem END AS problem
FROM nearest_province JOIN build_target_datetimes USING (request_id)
