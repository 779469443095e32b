-- uses: holds
WITH touched AS (
    SELECT *, unnest(range(date_trunc('hour', event_timestamp), next_at, INTERVAL 1 HOUR)) AS hour_start
    FROM holds
    WHERE zone_id IS NOT NULL
), pieces AS (
    SELECT *, epoch_us(least(next_at, hour_start + INTERVAL 1 HOUR))
              - epoch_us(greatest(event_timestamp, hour_start)) AS held
    FROM touched
)
SELECT zone_name, hour_start, sum(held) / 1e6 AS observed_seconds, sum(held * is_occupied) / 1e6 AS occupied_seconds,
       occupied_seconds / observed_seconds AS occupancy_rate
FROM pieces
GROUP BY zone_name, hour_start
