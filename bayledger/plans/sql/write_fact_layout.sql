-- uses: facts
SELECT event_date, peak_hour_flag, occupancy_status,
       count(*) AS total_events, count(DISTINCT zone_id) AS zones, min(id) AS first_id, max(id) AS last_id
FROM facts
GROUP BY ALL
