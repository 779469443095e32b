-- uses: zones, load_dim_zones, facts, stored_facts
SELECT 'zones_read' AS stage, count(*) AS row_count FROM raw_zones
UNION ALL SELECT 'zones_known', count(*) FROM raw_zones WHERE community_name_en IS DISTINCT FROM 'Unknown'
UNION ALL SELECT 'zones_positive', count(*) FROM raw_zones
          WHERE community_name_en IS DISTINCT FROM 'Unknown' AND park_spaces_count > 0
UNION ALL SELECT 'zones_clean', count(*) FROM zones
UNION ALL SELECT 'zones_quarantined', count(*) FROM zones ANTI JOIN load_dim_zones USING (zone_id)
UNION ALL SELECT 'zones_loaded', count(*) FROM load_dim_zones
UNION ALL SELECT 'events_read', count(*) FROM sensor_events
UNION ALL SELECT 'events_quarantined', count(*) FROM facts WHERE is_violating
UNION ALL SELECT 'events_loaded', count(*) FROM stored_facts
UNION ALL SELECT 'events_with_zone', count(zone_id) FROM stored_facts
