WITH records AS (
    SELECT * EXCLUDE (offset_s, steps, vectors, verdict),
        unnest(list_transform(steps, lambda s, i: {
            'local_ts': make_timestamp((s + offset_s) * 1000000),
            'field_values': list_transform(vectors, lambda v: v[i])})) AS step
    FROM payload_blocks WHERE verdict = 'ok'
)
SELECT * EXCLUDE (step), step.local_ts, step.local_ts::DATE AS local_date, step.field_values
FROM records
