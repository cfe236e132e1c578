SELECT variable, model,
    (date_diff('microsecond', issued_at, local_ts) // 43200000000 * 12)::INT AS lead_hours,
    count(*) AS n_pairs, if(abs(avg(error)) <= 1e-9, 0, avg(error)) AS bias,
    avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse
FROM run_pairs WHERE local_ts >= issued_at GROUP BY ALL
