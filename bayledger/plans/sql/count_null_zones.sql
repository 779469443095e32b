-- uses: quality_verdict
SELECT null_zones FROM quality_verdict
