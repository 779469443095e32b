-- uses: zoned_facts
SELECT zone_name, event_date, period,
       count(*) AS total_events, count(*) FILTER (occupancy_status = 'Occupied') AS occupied_events,
       count(DISTINCT spot_id) AS spots,
       (2000 * occupied_events + total_events) // (2 * total_events) / 10 AS avg_occupancy_pct
FROM zoned_facts
GROUP BY CUBE (zone_name, event_date, period)
HAVING total_events > 0
