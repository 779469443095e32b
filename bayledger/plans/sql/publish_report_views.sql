-- uses: etl_full_refresh, stored_facts
WITH over_all_facts AS (
    SELECT if(period IS NULL, 'vw_hourly_occupancy', 'vw_peak_comparison') AS view_name,
           coalesce(period, hour_of_day::TEXT) AS label,
           count(*) AS total_events, count(*) FILTER (occupancy_status = 'Occupied') AS occupied_events
    FROM stored_facts
    GROUP BY GROUPING SETS (hour_of_day, period)
)
SELECT 'vw_zone_occupancy' AS view_name, zone_name AS label, * EXCLUDE (zone_name) FROM etl_full_refresh
UNION ALL
SELECT view_name, label, NULL, total_events, NULL, (2000 * occupied_events + total_events) // (2 * total_events) / 10
FROM over_all_facts
