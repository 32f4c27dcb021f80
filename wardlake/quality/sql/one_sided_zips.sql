-- uses: complaints_per_business
SELECT * EXCLUDE (complaints_per_business) FROM complaints_per_business
WHERE active_license_count = 0 OR complaint_count = 0
