-- uses: stage_licenses
SELECT * FROM stage_licenses WHERE license_status = 'Active' AND zip_code IS NOT NULL
