-- uses: stage_licenses
SELECT * FROM stage_licenses
WHERE license_status = 'Active' AND extract_date = (SELECT max(extract_date) FROM stage_licenses)
