-- uses: zones
SELECT src_order, zone_id, zone_name FROM zones
