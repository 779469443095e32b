-- uses: kpi_summary, zone_occupancy_rate, vehicle_type_shares, hourly_profile, peak_profile, traffic_level_counts
SELECT selection_id, 'kpi' AS panel, 'all' AS item,
       unnest(['total_events', 'occupied_count', 'vacant_count', 'avg_occ_pct', 'avg_duration', 'peak_events'])
           AS metric,
       unnest([total_events, occupied_count, vacant_count, avg_occ_pct, avg_duration, peak_events]) AS value
FROM kpi_summary
UNION ALL
SELECT selection_id, 'zone_rate', zone_name, unnest(['total', 'occupied', 'capacity', 'occupancy_pct']),
       unnest([total, occupied, capacity, occupancy_pct])
FROM zone_occupancy_rate
UNION ALL
SELECT selection_id, 'vehicles', vehicle_type, unnest(['count', 'share']), unnest([count, share])
FROM vehicle_type_shares
UNION ALL
SELECT selection_id, 'hourly', hour::TEXT, unnest(['occupancy_rate', 'events', 'occupancy_pct']),
       unnest([occupancy_rate, events, occupancy_pct])
FROM hourly_profile
UNION ALL
SELECT selection_id, 'peak', label, 'occupancy_pct', occupancy_pct FROM peak_profile
UNION ALL
SELECT selection_id, 'capacity', zone_name, unnest(['total_capacity', 'occupied_events']), unnest([capacity, occupied])
FROM zone_occupancy_rate
UNION ALL
SELECT selection_id, 'traffic', traffic_level, 'count', count FROM traffic_level_counts
