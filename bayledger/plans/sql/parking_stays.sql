-- uses: reading_runs
SELECT spot_id, min(event_timestamp) AS started_at,
       max(next_at) FILTER (next_state = 0 AND next_at <= event_timestamp + INTERVAL 24 HOURS) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 6e7 AS stay_minutes,
       count(*) AS readings,
       first(parking_lot_section ORDER BY event_timestamp) AS parking_lot_section,
       first(vehicle_type ORDER BY event_timestamp) AS vehicle_type,
       first(parking_duration_mins ORDER BY event_timestamp) AS booked_minutes
FROM reading_runs
WHERE is_occupied = 1
GROUP BY spot_id, run
