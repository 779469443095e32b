-- uses: zoned_facts
SELECT zone_name, date_trunc('hour', event_timestamp) AS hour_start,
       count(*) FILTER (NOT late) AS total_events, count(*) FILTER (NOT late AND is_occupied = 1) AS occupied_events,
       (2000 * occupied_events + total_events) // nullif(2 * total_events, 0) / 10 AS avg_occupancy_pct,
       count(*) FILTER (late) AS late_events
FROM (SELECT *, received_at > event_timestamp + INTERVAL 2 HOURS AS late FROM zoned_facts)
GROUP BY zone_name, hour_start
