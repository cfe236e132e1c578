-- Every known location against every site; place 1 is the nearest.
WITH locations AS (
    SELECT latitude, longitude FROM request_locations WHERE latitude + longitude IS NOT NULL
    UNION SELECT latitude, longitude FROM weather_points
    UNION SELECT latitude, longitude FROM weather_payloads
), measured AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1, greatest(0,
        sin(radians(site_lat - latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(site_lat))
        * sin(radians(site_lon - longitude) / 2) ** 2)))) AS distance_km
    FROM locations, provinces
)
SELECT latitude, longitude, province, distance_km, row_number() OVER (
    PARTITION BY latitude, longitude ORDER BY round(distance_km, 6), site_ord) AS place
FROM measured
