-- uses: first_reports
SELECT * FROM first_reports
