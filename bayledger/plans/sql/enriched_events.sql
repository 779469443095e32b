-- uses: build_fact_occupancy, zones
SELECT f.* EXCLUDE (zone_id), zone_name, total_capacity,
       hour(event_timestamp)::INT AS hour, dayname(event_timestamp) AS day_of_week
FROM build_fact_occupancy f JOIN zones USING (zone_id)
