SELECT request_id, latitude, longitude FROM default_request_coordinates WHERE route = 'predict'
