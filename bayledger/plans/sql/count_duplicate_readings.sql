-- uses: quality_verdict
SELECT duplicate_readings FROM quality_verdict
