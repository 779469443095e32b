-- uses: cleaned_releases, release_dates
WITH listings AS (
    SELECT *, release_no - row_number() OVER (PARTITION BY zone_name, total_capacity ORDER BY release_date) AS run
    FROM cleaned_releases JOIN release_dates USING (release_date)
), runs AS (
    SELECT zone_name, total_capacity, min(release_date) AS valid_from, last(next_date ORDER BY release_date) AS valid_to
    FROM listings
    GROUP BY zone_name, total_capacity, run
)
SELECT zone_name, row_number() OVER (PARTITION BY zone_name ORDER BY valid_from)::INT AS version,
       total_capacity, valid_from, valid_to, valid_to IS NULL AS is_current
FROM runs
