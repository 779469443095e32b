SELECT parking_spot_id, event_timestamp, count(*) AS copies,
       min(src_order) AS first_src_order, max(src_order) AS last_src_order,
       count(DISTINCT [occupancy_status]) AS statuses,
       count(DISTINCT occupancy_status) FILTER (occupancy_status IN ('Occupied', 'Vacant')) = 2 AS conflicting
FROM sensor_events
GROUP BY parking_spot_id, event_timestamp
HAVING copies > 1
