-- uses: facts, load_dim_zones
SELECT row_number() OVER (ORDER BY src_order) AS id, f.* EXCLUDE (id, zone_id, zone_name, total_capacity),
       z.zone_id, z.zone_name, z.total_capacity
FROM facts f LEFT JOIN load_dim_zones z ON z.zone_id = f.zone_id
WHERE NOT is_violating
