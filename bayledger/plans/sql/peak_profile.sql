-- uses: selected
SELECT selection_id, peak_hour_flag, period AS label, sum(is_occupied)::DOUBLE / count(*) AS occupancy_rate,
       round_even(occupancy_rate * 100 * 10, 0) / 10 AS occupancy_pct
FROM selected
GROUP BY selection_id, peak_hour_flag, period
