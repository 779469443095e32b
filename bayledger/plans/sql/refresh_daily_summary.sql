-- uses: first_reports, merge_resent_readings
SELECT parking_lot_section, event_timestamp::DATE AS event_date,
       count(origin) AS total_events,
       count(origin) FILTER (occupancy_status = 'Occupied') AS occupied_events,
       (2000 * occupied_events + total_events) // (2 * total_events) / 10 AS avg_occupancy_pct,
       total_events - count(src_order) AS events_change,
       occupied_events - count(src_order) FILTER (occupancy_status = 'Occupied') AS occupied_change
FROM (FROM first_reports UNION ALL BY NAME FROM merge_resent_readings)
GROUP BY parking_lot_section, event_date
HAVING total_events > 0
