-- uses: selected
SELECT selection_id, hour_of_day AS hour, sum(is_occupied)::DOUBLE / count(*) AS occupancy_rate, count(*) AS events,
       round_even(occupancy_rate * 100 * 10, 0) / 10 AS occupancy_pct
FROM selected
WHERE event_timestamp IS NOT NULL
GROUP BY selection_id, hour_of_day
