-- uses: stored_facts
SELECT zone_name, total_capacity,
       count(*) AS total_events, count(*) FILTER (occupancy_status = 'Occupied') AS occupied_events,
       (2000 * occupied_events + total_events) // (2 * total_events) / 10 AS avg_occupancy_pct
FROM stored_facts
WHERE zone_id IS NOT NULL
GROUP BY zone_name, total_capacity
