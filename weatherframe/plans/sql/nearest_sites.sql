SELECT * EXCLUDE (place) FROM site_distances WHERE place = 1
