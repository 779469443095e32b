-- uses: zoned_facts, zone_release_changes, release_dates
WITH rates AS (
    SELECT release_date, zone_name,
           avg(is_occupied) FILTER (event_date < release_date) AS rate_before,
           avg(is_occupied) FILTER (event_date >= release_date) AS rate_after
    FROM zoned_facts JOIN release_dates ON event_date BETWEEN release_date - 7 AND release_date + 6
    GROUP BY GROUPING SETS ((release_date, zone_name), (release_date))
), common AS (
    SELECT release_date, rate_after - rate_before AS common_change FROM rates WHERE zone_name IS NULL
)
SELECT release_date, zone_name, old_capacity, new_capacity, rate_before, rate_after, common_change,
       rate_after - rate_before - common_change AS effect
FROM zone_release_changes JOIN rates USING (release_date, zone_name) JOIN common USING (release_date)
WHERE old_capacity <> new_capacity AND effect IS NOT NULL
