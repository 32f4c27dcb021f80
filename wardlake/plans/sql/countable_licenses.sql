-- uses: active_licenses
SELECT * FROM active_licenses
