-- uses: readings
WITH spots AS (
    SELECT *, max(event_timestamp) OVER () > event_timestamp + INTERVAL 24 HOURS AS stale
    FROM readings
    WHERE next_at IS NULL
)
SELECT zone_name, total_capacity,
       count(*) FILTER (NOT stale AND is_occupied = 1) AS occupied_spots,
       count(*) FILTER (NOT stale AND is_occupied = 0) AS vacant_spots,
       count(*) FILTER (stale) AS stale_spots,
       total_capacity * vacant_spots // nullif(occupied_spots + vacant_spots, 0) AS estimated_free,
       max(event_timestamp) AS last_reading_at
FROM spots
WHERE zone_id IS NOT NULL
GROUP BY zone_name, total_capacity
