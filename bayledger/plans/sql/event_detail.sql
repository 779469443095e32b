-- uses: selected
SELECT selection_id,
       row_number() OVER (PARTITION BY selection_id ORDER BY event_timestamp DESC NULLS LAST, id) AS position,
       event_timestamp, zone_name, spot_id, occupancy_status, vehicle_type,
       parking_duration_mins, payment_amount, weather_temp, traffic_level
FROM selected
