-- uses: facts
SELECT CASE WHEN weather_temp BETWEEN -50 AND 60 THEN (floor(weather_temp / 5) * 5)::INT END AS temp_band,
       traffic_level,
       count(*) AS total_events, avg(is_occupied) AS occupancy_rate, avg(hour_rate) AS expected_rate,
       occupancy_rate / nullif(expected_rate, 0) AS lift
FROM (SELECT *, avg(is_occupied) OVER (PARTITION BY hour_of_day) AS hour_rate
      FROM facts WHERE event_timestamp IS NOT NULL)
GROUP BY temp_band, traffic_level
