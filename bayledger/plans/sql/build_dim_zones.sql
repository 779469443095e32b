-- uses: zones
SELECT * EXCLUDE (src_order) FROM zones
