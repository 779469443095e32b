-- uses: zones, facts
SELECT 'dim_zones' AS table_name, 'zone_name' AS column_name, 'not_null' AS rule, count(*) AS violations
FROM zones WHERE zone_name IS NULL
UNION ALL SELECT 'dim_zones', 'total_capacity', 'not_null', count(*) FROM zones WHERE total_capacity IS NULL
UNION ALL SELECT 'dim_zones', 'zone_name', 'max_length', count(*) FROM zones WHERE length(zone_name) > 100
UNION ALL SELECT 'dim_zones', 'parking_area', 'max_length', count(*) FROM zones WHERE length(parking_area) > 100
UNION ALL SELECT 'fact_occupancy', 'event_timestamp', 'not_null', count(*) FROM facts WHERE event_timestamp IS NULL
UNION ALL SELECT 'fact_occupancy', 'spot_id', 'not_null', count(*) FROM facts WHERE spot_id IS NULL
UNION ALL SELECT 'fact_occupancy', 'occupancy_status', 'max_length', count(*)
          FROM facts WHERE length(occupancy_status) > 20
UNION ALL SELECT 'fact_occupancy', 'traffic_level', 'max_length', count(*) FROM facts WHERE length(traffic_level) > 20
UNION ALL SELECT 'fact_occupancy', 'vehicle_type', 'max_length', count(*) FROM facts WHERE length(vehicle_type) > 50
