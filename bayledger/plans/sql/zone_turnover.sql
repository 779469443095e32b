-- uses: parking_stays, readings
SELECT zone_name, count(*) AS stays, stays / count(DISTINCT s.spot_id) AS stays_per_spot,
       avg(stay_minutes) AS mean_minutes,
       list(stay_minutes ORDER BY stay_minutes)[(stays + 1) // 2] AS median_minutes,
       list(stay_minutes ORDER BY stay_minutes)[(9 * stays + 9) // 10] AS p90_minutes,
       count(*) FILTER (booked_minutes > 0 AND stay_minutes > booked_minutes) AS overstays
FROM parking_stays s JOIN readings r ON r.spot_id = s.spot_id AND r.event_timestamp = s.started_at
WHERE ended_at IS NOT NULL AND zone_id IS NOT NULL
GROUP BY zone_name
