-- uses: zones
SELECT z.* EXCLUDE (zone_id, load_timestamp), r.load_timestamp FROM zones z JOIN raw_zones r USING (src_order)
