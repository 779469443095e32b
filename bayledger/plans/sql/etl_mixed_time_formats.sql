-- uses: csv_fields, read_events_csv, load_dim_zones
WITH written AS (
    SELECT file_name, line_no, max(text) FILTER (name = 'Timestamp') AS stamp
    FROM csv_fields
    WHERE feed = 'sensor'
    GROUP BY file_name, line_no
    HAVING count(*) FILTER (is_bad AND name <> 'Timestamp') = 0
), tried AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                THEN try_cast(stamp AS TIMESTAMP) END AS iso,
           CASE WHEN regexp_full_match(stamp, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d') THEN stamp END AS slashed,
           [if(stamp[11] = ' ', iso, NULL), iso,
            try_strptime(slashed, '%d/%m/%Y %H:%M'), try_strptime(slashed, '%m/%d/%Y %H:%M')] AS times,
           list_position([found IS NOT NULL FOR found IN times], true) AS time_format
    FROM written
)
SELECT file_name, line_no, time_format, times[time_format] AS event_timestamp, z.zone_id, parking_spot_id AS spot_id,
       (occupancy_status IS NOT DISTINCT FROM 'Occupied')::SMALLINT AS is_occupied,
       (hour(times[time_format]) IN (7, 8, 9, 17, 18, 19))::SMALLINT AS peak_hour_flag
FROM tried
JOIN read_events_csv USING (file_name, line_no)
LEFT JOIN section_lookup l USING (parking_lot_section)
LEFT JOIN load_dim_zones z ON z.zone_name = upper(replace(l.zone_name, 'ß', 'ss'))
WHERE time_format > 0 AND parking_spot_id IS NOT NULL
  AND (length(occupancy_status) > 20 OR length(nearby_traffic_level) > 20 OR length(vehicle_type) > 50) IS NOT TRUE
