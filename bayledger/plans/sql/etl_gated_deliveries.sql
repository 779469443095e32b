-- uses: facts, load_dim_zones
SELECT parking_lot_section, received_at::DATE AS received_date,
       count(*) AS total_rows,
       count(*) FILTER (z.zone_id IS NULL) AS null_zones,
       count(*) - count(DISTINCT (spot_id, event_timestamp)) AS duplicate_readings,
       count(*) FILTER (is_invalid) AS invalid_status,
       count(*) FILTER (is_violating) AS constraint_rows,
       null_zones + duplicate_readings + invalid_status + constraint_rows = 0 AS passed,
       if(passed, total_rows, 0) AS loaded_rows
FROM facts f LEFT JOIN load_dim_zones z ON z.zone_id = f.zone_id
GROUP BY parking_lot_section, received_date
