-- uses: holds
WITH changes AS (
    SELECT zone_name, is_occupied, unnest([event_timestamp, next_at]) AS instant, unnest([1, -1]) AS change
    FROM holds
    WHERE zone_id IS NOT NULL
), states AS (
    SELECT DISTINCT zone_name, instant,
           sum(change) OVER so_far > 0
               AND 10 * sum(change * is_occupied) OVER so_far >= 9 * sum(change) OVER so_far AS is_full
    FROM changes
    WINDOW so_far AS (PARTITION BY zone_name ORDER BY instant)
), switches AS (
    FROM states QUALIFY is_full IS DISTINCT FROM lag(is_full) OVER (PARTITION BY zone_name ORDER BY instant)
), stretches AS (
    SELECT *, lead(instant) OVER (PARTITION BY zone_name ORDER BY instant) AS ended_at FROM switches
)
SELECT zone_name, instant AS started_at, ended_at, (epoch_us(ended_at) - epoch_us(instant)) / 6e7 AS full_minutes
FROM stretches
WHERE is_full AND full_minutes >= 30
