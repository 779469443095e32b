-- uses: holds
WITH RECURSIVE on_the_hour AS (
    FROM (SELECT *, unnest(range(date_trunc('hour', event_timestamp), next_at, INTERVAL 1 HOUR)) AS instant FROM holds)
    WHERE instant >= event_timestamp
), chances AS (
    SELECT a.parking_lot_section, hour(a.instant) AS step_hour,
           (count(*) FILTER (a.is_occupied = 1 AND b.is_occupied = 0) + 1)
               / (count(*) FILTER (a.is_occupied = 1) + 2) AS freed,
           (count(*) FILTER (a.is_occupied = 0 AND b.is_occupied = 0) + 1)
               / (count(*) FILTER (a.is_occupied = 0) + 2) AS stays_free
    FROM on_the_hour a JOIN on_the_hour b ON b.spot_id = a.spot_id AND b.instant = a.instant + INTERVAL 1 HOUR
    WHERE a.parking_lot_section IS NOT NULL
    GROUP BY ALL
), outlook AS (
    SELECT parking_lot_section, unnest(range(24))::INT AS hour_of_day, 0 AS hours_ahead, 0::DOUBLE AS vacant_chance
    FROM (SELECT DISTINCT parking_lot_section FROM chances)
    UNION ALL
    SELECT o.parking_lot_section, hour_of_day, hours_ahead + 1,
           vacant_chance * coalesce(stays_free, 0.5) + (1 - vacant_chance) * coalesce(freed, 0.5)
    FROM outlook o
    LEFT JOIN chances c ON c.parking_lot_section = o.parking_lot_section
                       AND step_hour = (hour_of_day + hours_ahead) % 24
    WHERE hours_ahead < 6
)
SELECT * FROM outlook WHERE hours_ahead > 0
