-- uses: cleaned_lists
SELECT row_number() OVER (ORDER BY src_order)::INT AS zone_id, * EXCLUDE (release_date)
FROM cleaned_lists
WHERE release_date IS NULL
