-- uses: quality_verdict
SELECT invalid_status FROM quality_verdict
