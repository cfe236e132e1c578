SELECT if(code = 200, 'success', 'error') AS status, code, unnest(reasons) AS reason
FROM (VALUES
    (200, ['ok']),
    (400, ['missing_param', 'bad_date', 'bad_hour', 'hour_out_of_range', 'bad_interval']),
    (404, ['not_found']),
    (500, ['bad_coordinate', 'not_ready', 'bad_day_count', 'fetch_failed', 'bad_block'])
) AS codes(code, reasons)
