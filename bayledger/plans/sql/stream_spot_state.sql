SELECT parking_spot_id AS spot_id, event_timestamp, src_order, occupancy_status, parking_lot_section, vehicle_type,
       count(*) OVER (PARTITION BY parking_spot_id) AS messages
FROM sensor_events
WHERE parking_spot_id IS NOT NULL AND event_timestamp IS NOT NULL AND occupancy_status IN ('Occupied', 'Vacant')
QUALIFY row_number() OVER (PARTITION BY parking_spot_id ORDER BY event_timestamp DESC, src_order) = 1
