-- uses: zoned_facts
SELECT zone_name, dayname(event_timestamp) AS day_of_week, hour_of_day,
       count(*) AS total_events, count(*) FILTER (occupancy_status = 'Occupied') AS occupied_events,
       (2000 * occupied_events + total_events) // (2 * total_events) / 10 AS avg_occupancy_pct
FROM zoned_facts
GROUP BY zone_name, day_of_week, hour_of_day
