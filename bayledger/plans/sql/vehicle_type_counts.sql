-- uses: selected
SELECT selection_id, vehicle_type, count(*) AS count FROM selected WHERE vehicle_type IS NOT NULL GROUP BY ALL
