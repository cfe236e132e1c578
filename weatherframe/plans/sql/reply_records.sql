SELECT fetch_id, list({
    'date': local_ts::TEXT || if(interval_name = 'current', '', '+00:00'),
    'field_values': field_values} ORDER BY local_ts) AS records
FROM block_steps GROUP BY fetch_id
