-- uses: business_sites, located_requests
WITH pairs AS (
    SELECT site.*, complaint_type, 1 AS complaint
    FROM business_sites AS site JOIN located_requests AS request
        ON request.latitude BETWEEN site.latitude - 0.001 AND site.latitude + 0.001
    WHERE 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(request.latitude - site.latitude) / 2), 2)
        + cos(radians(site.latitude)) * cos(radians(request.latitude))
        * pow(sin(radians(request.longitude - site.longitude) / 2), 2)))) <= 100
)
SELECT business_id, latitude, longitude, count(complaint) AS complaint_count,
    count(DISTINCT complaint_type) AS distinct_complaint_types
FROM business_sites LEFT JOIN pairs USING (business_id, latitude, longitude) GROUP BY ALL
