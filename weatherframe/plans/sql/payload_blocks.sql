-- DuckDB converts between JSON types, so this notices broken JSON but not, say, a quoted number.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) AND ltrim(payload) LIKE '{%' THEN payload END AS doc
    FROM attempts JOIN field_catalog USING (interval_name) WHERE payload IS NOT NULL
), parsed AS (
    SELECT *, (doc ->> 'utc_offset_s')::BIGINT AS offset_s, interval_name = 'current' AS is_current,
        unnest(from_json(doc -> interval_name, '{
            "start_s": "BIGINT", "end_s": "BIGINT", "step_s": "BIGINT",
            "variables": [{"value": "DOUBLE", "floats": ["DOUBLE"], "longs": ["DOUBLE"]}]}'))
    FROM documents
), bound AS (
    SELECT *,
        CASE WHEN is_current THEN [start_s] WHEN step_s > 0 THEN range(start_s, end_s, step_s) END
            AS steps,
        list_transform(fields, lambda name, i: CASE
            WHEN is_current THEN if(variables[i].value IS NULL, NULL, [variables[i].value])
            WHEN name IN ('sunrise', 'sunset') THEN variables[i].longs
            ELSE variables[i].floats END) AS vectors
    FROM parsed
)
SELECT fetch_id, fetched_at, endpoint, interval_name, latitude, longitude, start_s, step_s,
    offset_s, steps, vectors,
    CASE
        WHEN doc IS NULL THEN 'unreadable'
        WHEN start_s IS NULL OR offset_s IS NULL THEN 'no_block'
        WHEN steps IS NULL THEN 'bad_axis'
        WHEN coalesce(len(variables), 0) < len(fields) THEN 'few_variables'
        WHEN len(list_filter(vectors, lambda v: len(v) <> len(steps))) > 0 THEN 'bad_length'
        ELSE 'ok'
    END AS verdict
FROM bound
