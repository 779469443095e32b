-- uses: build_dim_zones
SELECT * FROM build_dim_zones WHERE length(zone_name) <= 100 AND coalesce(length(parking_area), 0) <= 100
