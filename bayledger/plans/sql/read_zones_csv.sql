-- uses: csv_fields
SELECT file_name, line_no,
       max(text) FILTER (name = 'community_name_ar') AS community_name_ar,
       max(text) FILTER (name = 'community_name_en') AS community_name_en,
       max(as_bigint) FILTER (name = 'community_num') AS community_num,
       max(text) FILTER (name = 'parking_area') AS parking_area,
       max(as_int) FILTER (name = 'park_spaces_count') AS park_spaces_count,
       max(text) FILTER (name = 'load_timestamp') AS load_timestamp,
       CASE WHEN bool_or(too_wide) THEN 'too_wide' WHEN bool_or(is_bad) THEN 'bad_value' END AS problem
FROM csv_fields
WHERE feed = 'zone'
GROUP BY file_name, line_no
