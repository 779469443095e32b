WITH lines AS (
    SELECT 'sensor' AS feed, file_name, line_no, ltrim(line_text, chr(65279)) AS line FROM sensor_csv_lines
    UNION ALL
    SELECT 'zone', file_name, line_no, ltrim(line_text, chr(65279)) FROM zone_csv_lines
), split AS (
    SELECT *,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines
), records AS (
    SELECT *, first(fields) OVER in_file AS names
    FROM split
    WINDOW in_file AS (PARTITION BY feed, file_name ORDER BY line_no)
    QUALIFY line NOT IN ('', first(line) OVER in_file)
), cells AS (
    SELECT feed, file_name, line_no, len(fields) > len(names) AS too_wide,
           unnest(names) AS name, unnest(fields) AS field
    FROM records
)
SELECT * EXCLUDE (field),
       CASE WHEN NOT too_wide
             AND field NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
            THEN field END AS text,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(text AS TIMESTAMP) END AS as_time,
       CASE WHEN regexp_full_match(text, '-?\d+(\.\d+)?') THEN text END AS number,
       try_cast(number AS BIGINT) AS as_bigint,
       try_cast(number AS INT) AS as_int,
       CASE WHEN isfinite(try_cast(number AS DOUBLE)) THEN try_cast(number AS DOUBLE) END AS as_double,
       text IS NOT NULL AND CASE
           WHEN feed = 'sensor' AND name = 'Timestamp' THEN as_time IS NULL
           WHEN name IN ('Parking_Spot_ID', 'community_num') THEN as_bigint IS NULL
           WHEN name IN ('Parking_Duration', 'park_spaces_count') THEN as_int IS NULL
           WHEN name IN ('Payment_Amount', 'Weather_Temperature') THEN as_double IS NULL
           ELSE false END AS is_bad
FROM cells
