SELECT fetch_id, interval_name, verdict,
    if(verdict = 'ok', len(steps), NULL) AS n_steps,
    if(verdict = 'ok', make_timestamp((start_s + offset_s) * 1000000), NULL) AS start_local,
    if(verdict = 'ok', len(list_filter(vectors, lambda v: v IS NULL)), NULL)::INT AS n_absent
FROM payload_blocks
