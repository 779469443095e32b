-- uses: facts, upsert_dim_zones
SELECT id, event_timestamp, spot_id, z.zone_id, z.zone_name
FROM facts f
JOIN section_lookup l USING (parking_lot_section)
JOIN upsert_dim_zones z ON z.zone_name = upper(replace(l.zone_name, 'ß', 'ss'))
WHERE f.zone_id IS NULL
