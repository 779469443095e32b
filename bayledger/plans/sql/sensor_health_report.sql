-- uses: reading_runs
WITH measured AS (
    SELECT *,
           epoch_us(event_timestamp) - epoch_us(min(event_timestamp) OVER (PARTITION BY spot_id, run)) AS steady,
           count(*) FILTER (previous_state <> is_occupied)
               OVER (PARTITION BY spot_id ORDER BY event_timestamp RANGE INTERVAL 600 SECONDS PRECEDING) AS burst
    FROM reading_runs
)
SELECT spot_id, count(*) AS readings, count(*) FILTER (previous_state <> is_occupied) AS changes,
       count(*) FILTER (event_timestamp > previous_at + INTERVAL 24 HOURS) AS silences,
       max(steady) / 3.6e9 AS longest_steady_hours, max(burst) AS max_changes_10min
FROM measured
GROUP BY spot_id
