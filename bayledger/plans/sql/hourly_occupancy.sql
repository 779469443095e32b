-- uses: facts
SELECT hour_of_day, count(*) AS total_events,
       (2000 * sum(is_occupied) + total_events) // (2 * total_events) / 10 AS avg_occupancy_pct
FROM facts
WHERE event_timestamp IS NOT NULL
GROUP BY hour_of_day
