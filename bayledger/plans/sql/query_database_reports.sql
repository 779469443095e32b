-- uses: publish_report_views, stored_facts
SELECT view_name AS report, * EXCLUDE (view_name) FROM publish_report_views
UNION ALL
SELECT 'daily_occupancy', event_date::TEXT, NULL,
       count(*) AS total_events, count(*) FILTER (occupancy_status = 'Occupied') AS occupied_events,
       (2000 * occupied_events + total_events) // (2 * total_events) / 10
FROM stored_facts
WHERE zone_id IS NOT NULL
GROUP BY event_date
