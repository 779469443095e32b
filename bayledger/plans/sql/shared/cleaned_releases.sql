-- uses: cleaned_lists
SELECT * FROM cleaned_lists WHERE release_date IS NOT NULL AND zone_name IS NOT NULL
