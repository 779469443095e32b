-- uses: zones
SELECT row_number() OVER (ORDER BY e.src_order) AS id,
       e.src_order, received_at, parking_lot_section, event_timestamp,
       event_timestamp::DATE AS event_date,
       hour(event_timestamp)::INT AS hour_of_day,
       z.zone_id, z.zone_name, z.total_capacity,
       parking_spot_id AS spot_id,
       occupancy_status,
       (occupancy_status IS NOT DISTINCT FROM 'Occupied')::SMALLINT AS is_occupied,
       coalesce(hour_of_day BETWEEN 7 AND 9 OR hour_of_day BETWEEN 17 AND 19, false)::SMALLINT AS peak_hour_flag,
       if(peak_hour_flag = 1, 'Peak hours', 'Off-peak') AS period,
       vehicle_type,
       if(isnan(payment_amount), NULL, payment_amount) AS payment_amount,
       parking_duration AS parking_duration_mins,
       if(isnan(weather_temperature), NULL, weather_temperature) AS weather_temp,
       nearby_traffic_level AS traffic_level,
       coalesce(occupancy_status NOT IN ('Occupied', 'Vacant'), true) AS is_invalid,
       coalesce(event_timestamp IS NULL OR parking_spot_id IS NULL OR length(occupancy_status) > 20
                OR length(nearby_traffic_level) > 20 OR length(vehicle_type) > 50, false) AS is_violating
FROM sensor_events e
LEFT JOIN section_lookup l USING (parking_lot_section)
LEFT JOIN zones z ON z.zone_name = upper(replace(l.zone_name, 'ß', 'ss'))
