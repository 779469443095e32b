-- uses: cleaned_lists
WITH listings AS (
    SELECT *, min((coalesce(release_date, DATE '0001-01-01'), src_order)) OVER (PARTITION BY zone_name) AS first_listed
    FROM cleaned_lists
    WHERE release_date IS NULL OR zone_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_name ORDER BY release_date DESC NULLS LAST) = 1
)
SELECT row_number() OVER (ORDER BY first_listed)::INT AS zone_id,
       zone_name, community_num, parking_area, total_capacity, load_timestamp, release_date AS last_release
FROM listings
