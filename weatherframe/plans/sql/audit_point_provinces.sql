SELECT point_id, p.province AS registered_province, r.distance_km AS registered_km,
    n.province AS nearest_province, n.distance_km AS nearest_km, r.province = n.province AS agrees
FROM weather_points p
JOIN nearest_sites n USING (latitude, longitude)
LEFT JOIN site_distances r
    ON r.latitude = p.latitude AND r.longitude = p.longitude AND r.province = p.province
