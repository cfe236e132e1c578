WITH files AS (
    SELECT file_id, list_filter(
        regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n|\r$'),
        lambda line: line <> '') AS lines
    FROM prediction_files
), lines AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line FROM files
), cut AS (
    SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS cells
    FROM lines
), quoted AS (
    SELECT file_id, line_no, generate_subscripts(cells, 1) AS place, unnest(cells) AS raw FROM cut
), cells AS (
    SELECT * EXCLUDE (raw), if(raw LIKE '"%',
        replace(regexp_extract(raw, '(?s)^"((?:[^"]|"")*)"?(.*)', 1), '""', '"')
            || regexp_extract(raw, '(?s)^"((?:[^"]|"")*)"?(.*)', 2),
        raw) AS cell
    FROM quoted
), headers AS (
    SELECT file_id, cell AS name, min(place) AS place FROM cells WHERE line_no = 0 GROUP BY ALL
), usable AS (
    SELECT file_id FROM headers WHERE name IN ('province', 'datetime')
    GROUP BY ALL HAVING count(*) = 2
), named AS (
    SELECT file_id, line_no, name, nullif(cell, '') AS text, CASE
        WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number
    FROM cells JOIN usable USING (file_id) LEFT JOIN headers USING (file_id, place)
    WHERE line_no > 0
), records AS (
    SELECT file_id, line_no,
        max(text) FILTER (name = 'province') AS province,
        max(text) FILTER (name = 'datetime') AS datetime,
        map_from_entries(list((name, number)) FILTER (name IS NOT NULL)) AS numbers
    FROM named GROUP BY ALL
)
SELECT file_id, line_no::INT AS line_no, province, datetime,
    numbers['temperature_2m_Random_Forest'] AS temperature_2m_random_forest,
    numbers['temperature_2m_Linear_Regression'] AS temperature_2m_linear_regression,
    numbers['temperature_2m_GBT'] AS temperature_2m_gbt,
    numbers['relative_humidity_2m_Random_Forest'] AS relative_humidity_2m_random_forest,
    numbers['relative_humidity_2m_Linear_Regression'] AS relative_humidity_2m_linear_regression,
    numbers['relative_humidity_2m_GBT'] AS relative_humidity_2m_gbt,
    numbers['wind_speed_10m_Random_Forest'] AS wind_speed_10m_random_forest,
    numbers['wind_speed_10m_Linear_Regression'] AS wind_speed_10m_linear_regression,
    numbers['wind_speed_10m_GBT'] AS wind_speed_10m_gbt,
    numbers['precipitation_Random_Forest'] AS precipitation_random_forest,
    numbers['precipitation_Linear_Regression'] AS precipitation_linear_regression,
    numbers['precipitation_GBT'] AS precipitation_gbt
FROM records
