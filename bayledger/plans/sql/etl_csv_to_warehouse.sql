-- uses: csv_events, read_zones_csv
WITH cleaned AS (
    SELECT upper(replace(regexp_replace(community_name_en,
                                        '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
                         'ß', 'ss')) AS zone_name,
           parking_area, park_spaces_count AS total_capacity
    FROM read_zones_csv
    WHERE problem IS NULL AND community_name_en IS DISTINCT FROM 'Unknown' AND park_spaces_count > 0
    QUALIFY row_number() OVER (PARTITION BY zone_name ORDER BY file_name, line_no) = 1
)
SELECT z.zone_name, total_capacity,
       count(*) AS total_events, count(*) FILTER (occupancy_status = 'Occupied') AS occupied_events,
       (2000 * occupied_events + total_events) // (2 * total_events) / 10 AS avg_occupancy_pct
FROM csv_events
JOIN section_lookup l USING (parking_lot_section)
JOIN cleaned z ON z.zone_name = upper(replace(l.zone_name, 'ß', 'ss'))
WHERE NOT is_quarantined AND length(z.zone_name) <= 100 AND coalesce(length(parking_area), 0) <= 100
GROUP BY z.zone_name, total_capacity
