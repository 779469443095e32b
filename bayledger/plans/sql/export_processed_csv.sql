-- uses: load_dim_zones, load_fact_occupancy, etl_full_refresh
SELECT 'dim_zones_processed' AS export_name,
       'zone_id,zone_name,community_num,parking_area,total_capacity,load_timestamp' AS header,
       count(*) AS row_count,
       3 * count(*) - count(community_num) - count(parking_area) - count(load_timestamp) AS null_cells
FROM load_dim_zones
UNION ALL
SELECT 'fact_occupancy_processed',
       'id,event_timestamp,zone_id,spot_id,occupancy_status,is_occupied,peak_hour_flag,'
           || 'vehicle_type,payment_amount,parking_duration_mins,weather_temp,traffic_level',
       count(*),
       7 * count(*) - count(zone_id) - count(occupancy_status) - count(vehicle_type) - count(payment_amount)
           - count(parking_duration_mins) - count(weather_temp) - count(traffic_level)
FROM load_fact_occupancy
UNION ALL
SELECT 'zone_occupancy_summary', 'zone_name,total_capacity,total_events,occupied_events,avg_occupancy_pct', count(*), 0
FROM etl_full_refresh
UNION ALL
SELECT 'hourly_occupancy_trend', 'hour_of_day,total_events,avg_occupancy_pct', count(DISTINCT hour(event_timestamp)), 0
FROM load_fact_occupancy
