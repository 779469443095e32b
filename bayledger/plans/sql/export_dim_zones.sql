-- uses: build_dim_zones
SELECT * FROM build_dim_zones
