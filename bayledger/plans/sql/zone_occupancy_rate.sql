-- uses: selected
SELECT selection_id, zone_name, count(*) AS total, count(*) FILTER (is_occupied = 1) AS occupied,
       total_capacity AS capacity, round_even(occupied / total * 100 * 10, 0) / 10 AS occupancy_pct
FROM selected
GROUP BY selection_id, zone_name, total_capacity
