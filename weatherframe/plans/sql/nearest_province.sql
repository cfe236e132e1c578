SELECT request_id, province, distance_km
FROM request_locations LEFT JOIN nearest_sites USING (latitude, longitude)
