SELECT * FROM sensor_events
WHERE parking_spot_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parking_spot_id, event_timestamp ORDER BY src_order) = 1
