-- uses: rename_zone_columns
SELECT * FROM rename_zone_columns WHERE zone_name IS DISTINCT FROM 'Unknown'
