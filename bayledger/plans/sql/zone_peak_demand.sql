-- uses: holds
WITH days AS (
    SELECT *, unnest(range(event_date::TIMESTAMP, next_at, INTERVAL 1 DAY)) AS midnight
    FROM holds
    WHERE zone_id IS NOT NULL AND is_occupied = 1
), changes AS (
    SELECT zone_name, total_capacity, midnight,
           unnest([greatest(event_timestamp, midnight), next_at]) AS instant, unnest([1, -1]) AS change
    FROM days
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY zone_name, midnight ORDER BY instant)::BIGINT AS level FROM changes
)
SELECT zone_name, midnight::DATE AS event_date, level AS peak_occupied, instant AS peak_at,
       total_capacity, level / total_capacity AS capacity_share
FROM levels
QUALIFY row_number() OVER (PARTITION BY zone_name, midnight ORDER BY level DESC, instant) = 1
