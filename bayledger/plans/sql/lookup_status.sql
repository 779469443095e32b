-- uses: zones
SELECT *,
       if(EXISTS (FROM zones z WHERE z.zone_name = l.zone_name), 'OK', 'NOT FOUND') AS status,
       EXISTS (FROM zones z WHERE z.zone_name = upper(replace(l.zone_name, 'ß', 'ss'))) AS resolves
FROM section_lookup l
