-- uses: facts
SELECT src_order, event_timestamp, spot_id, occupancy_status, zone_name
FROM facts
WHERE zone_id IS NOT NULL AND occupancy_status = 'Occupied'
