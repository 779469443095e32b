-- uses: zoned_facts
WITH days AS (
    SELECT zone_name, event_date, count(*) AS total_events,
           count(*) FILTER (occupancy_status = 'Occupied') AS occupied_events
    FROM zoned_facts
    GROUP BY ALL
)
SELECT zone_name, event_date, total_events, occupied_events / total_events AS occupancy_rate,
       (SELECT sum(occupied_events) / sum(total_events) FROM days w
        WHERE w.zone_name = d.zone_name AND w.event_date BETWEEN d.event_date - 6 AND d.event_date) AS rate_7d,
       occupancy_rate - (SELECT occupied_events / total_events FROM days w
                         WHERE w.zone_name = d.zone_name AND w.event_date = d.event_date - 7) AS week_change
FROM days d
