-- uses: stored_facts
SELECT zone_id, event_date,
       count(*) FILTER (event_timestamp >= TIMESTAMP '2025-03-03') AS live_events,
       count(*) - live_events AS archived_events,
       count(*) FILTER (occupancy_status = 'Occupied') AS occupied_events,
       count(*) FILTER (peak_hour_flag = 1) AS peak_events
FROM stored_facts
GROUP BY zone_id, event_date
