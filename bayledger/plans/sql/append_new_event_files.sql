-- uses: csv_events, stored_facts, load_dim_zones
WITH appended AS (
    SELECT e.*, z.zone_id,
           CASE WHEN NOT is_quarantined
                THEN (SELECT count(*) FROM stored_facts)
                     + row_number() OVER (PARTITION BY is_quarantined ORDER BY file_name, line_no) END AS id
    FROM csv_events e
    LEFT JOIN section_lookup l USING (parking_lot_section)
    LEFT JOIN load_dim_zones z ON z.zone_name = upper(replace(l.zone_name, 'ß', 'ss'))
)
SELECT file_name, count(line_no) AS rows_read, count(id) AS rows_loaded, rows_read - rows_loaded AS rows_quarantined,
       count(id) FILTER (zone_id IS NULL) AS null_zones, min(id) AS first_id, max(id) AS last_id
FROM (SELECT DISTINCT file_name FROM sensor_csv_lines) LEFT JOIN appended USING (file_name)
GROUP BY file_name
