-- uses: cleaned_lists, cleaned_releases, release_dates
WITH older AS (
    SELECT d.release_date, l.* EXCLUDE (release_date)
    FROM cleaned_lists l JOIN release_dates d ON l.release_date IS NOT DISTINCT FROM d.previous_date
    WHERE zone_name IS NOT NULL
)
SELECT release_date, zone_name,
       CASE WHEN o.src_order IS NULL THEN 'added' WHEN n.src_order IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       o.total_capacity AS old_capacity, n.total_capacity AS new_capacity,
       o.community_num AS old_community_num, n.community_num AS new_community_num,
       o.parking_area AS old_parking_area, n.parking_area AS new_parking_area
FROM older o FULL JOIN cleaned_releases n USING (release_date, zone_name)
WHERE old_capacity IS DISTINCT FROM new_capacity
   OR old_community_num IS DISTINCT FROM new_community_num
   OR old_parking_area IS DISTINCT FROM new_parking_area
