SELECT spec, min(request_id) AS first_request_id, count(*) AS n_requests
FROM fetch_specs WHERE problem IS NULL GROUP BY spec
