-- uses: vehicle_type_counts
SELECT *, count / sum(count) OVER (PARTITION BY selection_id) AS share FROM vehicle_type_counts
