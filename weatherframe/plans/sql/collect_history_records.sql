SELECT point_id, local_date, count(*)::INT AS n_records,
    list(struct_pack(date := local_ts::TEXT, temperature_2m := temperature_2m,
        relative_humidity_2m := relative_humidity_2m, wind_speed_10m := wind_speed_10m,
        precipitation := precipitation) ORDER BY local_ts) AS records
FROM settled_readings GROUP BY ALL
