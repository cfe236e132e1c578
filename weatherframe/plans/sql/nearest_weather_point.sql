WITH locations AS (
    SELECT DISTINCT latitude, longitude FROM request_locations
    WHERE latitude + longitude IS NOT NULL
), nearest AS (
    SELECT l.*, point_id, 2 * 6371 * asin(sqrt(least(1, greatest(0,
        sin(radians(p.latitude - l.latitude) / 2) ** 2
        + cos(radians(l.latitude)) * cos(radians(p.latitude))
        * sin(radians(p.longitude - l.longitude) / 2) ** 2)))) AS distance_km
    FROM locations l, weather_points p
    QUALIFY row_number() OVER (
        PARTITION BY l.latitude, l.longitude ORDER BY round(distance_km, 6), point_id) = 1
)
SELECT request_id, point_id, distance_km
FROM request_locations LEFT JOIN nearest USING (latitude, longitude)
