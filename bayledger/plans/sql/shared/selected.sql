-- uses: facts
SELECT selection_id, facts.*
FROM dashboard_selections
JOIN facts ON (zone_names IS NULL OR list_contains(zone_names, zone_name))
          AND status_filter IN ('All', occupancy_status)
WHERE zone_id IS NOT NULL
