-- uses: selected
SELECT selection_id, count(id) AS total_events,
       count(*) FILTER (is_occupied = 1) AS occupied_count,
       total_events - occupied_count AS vacant_count,
       if(total_events = 0, 0, round_even(occupied_count / total_events * 100 * 10, 0) / 10) AS avg_occ_pct,
       round_even(sum(parking_duration_mins)::DOUBLE / count(parking_duration_mins) * 10, 0) / 10 AS avg_duration,
       count(*) FILTER (peak_hour_flag = 1) AS peak_events
FROM dashboard_selections LEFT JOIN selected USING (selection_id)
GROUP BY selection_id
