-- uses: stored_facts
SELECT event_date, count(*) AS total_events, count(DISTINCT id) AS distinct_ids,
       min(id) AS first_id, max(id) AS last_id,
       count(*) FILTER (is_occupied = 1) AS occupied_events, count(*) FILTER (zone_id IS NULL) AS null_zones
FROM stored_facts
GROUP BY event_date
