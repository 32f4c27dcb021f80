-- uses: latest_active_licenses
SELECT DISTINCT business_id, latitude, longitude FROM latest_active_licenses
WHERE business_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
