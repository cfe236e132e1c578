-- Every valid hourly request that has a range of days, by dates or by counts, with its readings.
WITH hourly AS (
    SELECT *, (SELECT min(point_id) FROM weather_points p
               WHERE p.latitude = s.latitude AND p.longitude = s.longitude) AS point_id
    FROM fetch_specs s WHERE problem IS NULL AND interval_name = 'hourly'
), counted AS (
    SELECT *, list_transform(
        [-coalesce(past_days, 0)::BIGINT, coalesce(forecast_days, 7)::BIGINT - 1],
        lambda days: least(DATE '9999-12-31', greatest(DATE '0001-01-01',
            received_at::DATE + least(4000000, greatest(-4000000, days))::INT))) AS ends
    FROM hourly WHERE start_date IS NULL AND coalesce(past_days, forecast_days) IS NOT NULL
), ranges AS (
    SELECT 'dates' AS given_as, request_id, point_id, try_cast(start_date AS DATE) AS first_day,
        try_cast(end_date AS DATE) AS last_day
    FROM hourly
    WHERE start_date SIMILAR TO '\d{4}-\d\d-\d\d' AND end_date SIMILAR TO '\d{4}-\d\d-\d\d'
        AND year(first_day) >= 1 AND year(last_day) >= 1
    UNION ALL
    SELECT 'counts', request_id, point_id, ends[1], ends[2] FROM counted
)
SELECT given_as, request_id, q.point_id, count(local_ts)::INT AS n_records,
    (24 * greatest(last_day - first_day + 1, 0) - count(local_ts))::INT AS n_missing,
    coalesce(list(
        struct_pack(local_ts, temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation)
        ORDER BY local_ts) FILTER (local_ts IS NOT NULL), []) AS records
FROM ranges q LEFT JOIN settled_readings r
    ON r.point_id = q.point_id AND local_date BETWEEN first_day AND last_day
GROUP BY given_as, request_id, q.point_id, first_day, last_day
