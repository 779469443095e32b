-- uses: drop_unknown_zones
SELECT * FROM drop_unknown_zones WHERE total_capacity > 0
