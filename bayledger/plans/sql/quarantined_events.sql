-- uses: facts
SELECT src_order, received_at, parking_lot_section, spot_id, event_timestamp,
       concat_ws(',',
                 CASE WHEN event_timestamp IS NULL THEN 'event_timestamp:not_null' END,
                 CASE WHEN spot_id IS NULL THEN 'spot_id:not_null' END,
                 CASE WHEN length(occupancy_status) > 20 THEN 'occupancy_status:max_length' END,
                 CASE WHEN length(vehicle_type) > 50 THEN 'vehicle_type:max_length' END,
                 CASE WHEN length(traffic_level) > 20 THEN 'traffic_level:max_length' END) AS reason
FROM facts
WHERE is_violating
