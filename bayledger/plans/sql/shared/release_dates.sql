SELECT release_date,
       row_number() OVER by_date AS release_no,
       lag(release_date) OVER by_date AS previous_date,
       lead(release_date) OVER by_date AS next_date
FROM (SELECT DISTINCT release_date FROM zone_releases)
WINDOW by_date AS (ORDER BY release_date)
