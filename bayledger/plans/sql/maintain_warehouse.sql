-- uses: cleaned_lists, stored_facts, csv_events
WITH current_zones AS (
    SELECT zone_name, total_capacity
    FROM cleaned_lists
    WHERE length(zone_name) <= 100 AND coalesce(length(parking_area), 0) <= 100
    QUALIFY row_number() OVER (PARTITION BY zone_name ORDER BY release_date DESC NULLS LAST) = 1
), all_facts AS (
    SELECT parking_lot_section, occupancy_status, if(zone_id IS NULL, 'unzoned', 'loaded') AS origin FROM stored_facts
    UNION ALL
    SELECT parking_lot_section, occupancy_status, 'appended' FROM csv_events WHERE NOT is_quarantined
)
SELECT z.zone_name, total_capacity,
       count(origin) AS total_events, count(*) FILTER (occupancy_status = 'Occupied') AS occupied_events,
       (2000 * occupied_events + total_events) // nullif(2 * total_events, 0) / 10 AS avg_occupancy_pct,
       count(z.zone_name) FILTER (origin = 'unzoned') AS repaired_events,
       count(*) FILTER (origin = 'appended') AS appended_events
FROM all_facts
LEFT JOIN section_lookup l USING (parking_lot_section)
FULL JOIN current_zones z ON z.zone_name = upper(replace(l.zone_name, 'ß', 'ss'))
GROUP BY z.zone_name, total_capacity
