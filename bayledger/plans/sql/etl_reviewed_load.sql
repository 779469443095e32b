-- uses: stored_facts
WITH periods AS (
    SELECT period, count(*) AS total_events, count(*) FILTER (occupancy_status = 'Occupied') AS occupied_events
    FROM stored_facts
    GROUP BY period
), verdict AS (
    SELECT count(*) FILTER (zone_id IS NULL) AS null_zones,
           count(*) - count(DISTINCT (spot_id, event_timestamp)) AS duplicate_readings,
           count(*) FILTER (is_invalid) AS invalid_status,
           null_zones + duplicate_readings + invalid_status = 0 AS passed
    FROM stored_facts
)
SELECT period, total_events, (2000 * occupied_events + total_events) // (2 * total_events) / 10 AS avg_occupancy_pct,
       verdict.*
FROM periods, verdict
