-- uses: latest_active_licenses, located_requests
WITH sites AS (
    SELECT DISTINCT license_category, latitude, longitude FROM latest_active_licenses
    WHERE license_category IS NOT NULL
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
), requests AS (
    SELECT complaint_type, latitude, longitude,
        count(*) OVER (PARTITION BY complaint_type) / count(*) OVER () AS city_share
    FROM located_requests WHERE complaint_type IS NOT NULL
)
SELECT license_category, complaint_type, count(*) AS complaint_count,
    count(*) / sum(count(*)) OVER (PARTITION BY license_category) AS trade_share,
    trade_share / city_share AS city_lift
FROM sites AS site JOIN requests AS request ON request.latitude BETWEEN site.latitude - 0.001 AND site.latitude + 0.001
WHERE 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(request.latitude - site.latitude) / 2), 2)
    + cos(radians(site.latitude)) * cos(radians(request.latitude))
    * pow(sin(radians(request.longitude - site.longitude) / 2), 2)))) <= 100
GROUP BY license_category, complaint_type, city_share
