-- uses: zone_occupancy_rate
SELECT selection_id, zone_name, capacity AS total_capacity, occupied AS occupied_events FROM zone_occupancy_rate
