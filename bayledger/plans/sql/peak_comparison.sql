-- uses: facts
SELECT period, count(*) AS total_events,
       (2000 * sum(is_occupied) + total_events) // (2 * total_events) / 10 AS avg_occupancy_pct
FROM facts
GROUP BY period
