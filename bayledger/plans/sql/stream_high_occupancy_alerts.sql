SELECT parking_lot_section, window_start, window_start + INTERVAL 4 HOURS AS window_end,
       count(*) AS total_events, count(*) FILTER (occupancy_status = 'Occupied') AS occupied_events
FROM (SELECT *, date_trunc('hour', event_timestamp) - to_hours(unnest([0, 1, 2, 3])) AS window_start FROM sensor_events)
WHERE parking_lot_section IS NOT NULL AND received_at <= event_timestamp + INTERVAL 2 HOURS
GROUP BY parking_lot_section, window_start
HAVING total_events >= 4 AND 5 * occupied_events >= 4 * total_events
