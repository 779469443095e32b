-- uses: stored_facts
WITH scoped AS (
    SELECT 'all' AS scope, * FROM stored_facts
    UNION ALL
    SELECT 'week', * FROM stored_facts WHERE event_date BETWEEN DATE '2025-03-10' AND DATE '2025-03-16'
    UNION ALL
    SELECT 'day_peak', * FROM stored_facts WHERE event_date = DATE '2025-03-14' AND peak_hour_flag = 1
)
SELECT selection_id, scope, zone_name,
       count(*) AS total_events, count(*) FILTER (occupancy_status = 'Occupied') AS occupied_events,
       (2000 * occupied_events + total_events) // (2 * total_events) / 10 AS avg_occupancy_pct,
       min(id) AS first_id, max(id) AS last_id
FROM dashboard_selections
JOIN scoped ON (zone_names IS NULL OR list_contains(zone_names, zone_name))
           AND status_filter IN ('All', occupancy_status)
WHERE zone_id IS NOT NULL
GROUP BY selection_id, scope, zone_name
