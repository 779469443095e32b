-- uses: csv_fields
SELECT file_name, line_no,
       max(as_time) FILTER (name = 'Timestamp') AS event_timestamp,
       max(text) FILTER (name = 'Parking_Lot_Section') AS parking_lot_section,
       max(as_bigint) FILTER (name = 'Parking_Spot_ID') AS parking_spot_id,
       max(text) FILTER (name = 'Occupancy_Status') AS occupancy_status,
       max(text) FILTER (name = 'Vehicle_Type') AS vehicle_type,
       max(as_double) FILTER (name = 'Payment_Amount') AS payment_amount,
       max(as_int) FILTER (name = 'Parking_Duration') AS parking_duration,
       max(as_double) FILTER (name = 'Weather_Temperature') AS weather_temperature,
       max(text) FILTER (name = 'Nearby_Traffic_Level') AS nearby_traffic_level,
       CASE WHEN bool_or(too_wide) THEN 'too_wide' WHEN bool_or(is_bad) THEN 'bad_value' END AS problem
FROM csv_fields
WHERE feed = 'sensor'
GROUP BY file_name, line_no
