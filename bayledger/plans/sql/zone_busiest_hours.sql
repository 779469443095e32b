-- uses: zoned_facts
WITH cells AS (
    SELECT zone_name, hour_of_day,
           count(*) AS total_events, count(*) FILTER (occupancy_status = 'Occupied') AS occupied_events,
           (2000 * occupied_events + total_events) // (2 * total_events) / 10 AS avg_occupancy_pct,
           max(peak_hour_flag) = 1 AS is_peak
    FROM zoned_facts
    GROUP BY zone_name, hour_of_day
)
SELECT zone_name, row_number() OVER fullest::INT AS position, * EXCLUDE (zone_name)
FROM cells
WINDOW fullest AS (PARTITION BY zone_name ORDER BY avg_occupancy_pct DESC, total_events DESC, hour_of_day)
QUALIFY row_number() OVER fullest <= 3
