-- uses: read_events_csv
SELECT *,
       coalesce(problem IS NOT NULL OR event_timestamp IS NULL OR parking_spot_id IS NULL
                OR length(occupancy_status) > 20 OR length(nearby_traffic_level) > 20 OR length(vehicle_type) > 50,
                false) AS is_quarantined
FROM read_events_csv
