-- uses: active_licenses
SELECT zip_code, borough, count(DISTINCT business_id) AS active_license_count FROM active_licenses GROUP BY ALL
