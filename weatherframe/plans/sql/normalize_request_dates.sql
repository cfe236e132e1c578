WITH tidy AS (
    SELECT request_id, translate(
        regexp_replace(trim(date_input, ' '), '(?s)[ T][0-9]{1,2}:.*', ''), '/.', '--') AS text
    FROM prediction_requests
), parts AS (
    SELECT *, regexp_split_to_array(text, '[- ]') AS p,
        ['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september',
         'october', 'november', 'december'] AS months
    FROM tidy
), readings AS (
    -- Each reading is [year, month, day], in order of preference.
    SELECT request_id,
        CASE
            WHEN text SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN [p]
            WHEN text SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN [[p[3], p[2], p[1]], [p[3], p[1], p[2]]]
            WHEN text SIMILAR TO '\d{8}' THEN [[text[1:4], text[5:6], text[7:8]]]
            WHEN text SIMILAR TO '\d\d? [A-Za-z]+ \d{4}' THEN [[p[3], coalesce(
                list_position(months, lower(p[2])),
                list_position(list_transform(months, lambda m: m[1:3]), lower(p[2])))::TEXT, p[1]]]
            WHEN text SIMILAR TO '\d\d?-\d\d?-\d\d' THEN [['20' || p[3], p[2], p[1]]]
        END AS usual,
        CASE WHEN text SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN [[p[1], p[3], p[2]]] END AS day_first
    FROM parts
), dated AS (
    SELECT request_id, list_transform([usual, day_first], lambda options: list_any_value(
        list_transform(options, lambda r:
            try_cast(nullif(r[1], '0000') || '-' || r[2] || '-' || r[3] AS DATE)))) AS found
    FROM readings
)
SELECT request_id, found[1] AS target_date, coalesce(found[2], found[1]) AS day_first_date
FROM dated
