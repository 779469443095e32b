-- uses: zoned_facts, cleaned_releases
WITH demand AS (
    SELECT zone_name, event_date, total_capacity, count(*) FILTER (is_occupied = 1) AS occupied_events,
           count(DISTINCT spot_id) FILTER (is_occupied = 1) AS occupied_spots
    FROM zoned_facts
    GROUP BY ALL
)
SELECT d.zone_name, event_date, occupied_events, occupied_spots, release_date AS capacity_date,
       coalesce(r.total_capacity, d.total_capacity) AS total_capacity,
       occupied_spots / coalesce(r.total_capacity, d.total_capacity) AS spot_share
FROM demand d ASOF LEFT JOIN cleaned_releases r ON r.zone_name = d.zone_name AND r.release_date <= d.event_date
