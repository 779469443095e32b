-- uses: read_events_csv
SELECT date_trunc('hour', event_timestamp) AS hour_start,
       count(*) AS total_events, count(*) FILTER (occupancy_status = 'Occupied') AS occupied_events,
       (2000 * occupied_events + total_events) // (2 * total_events) / 10 AS avg_occupancy_pct,
       count(DISTINCT file_name) AS files
FROM read_events_csv
WHERE problem IS NULL AND event_timestamp IS NOT NULL
GROUP BY hour_start
