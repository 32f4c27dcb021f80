-- uses: active_licenses, current_requests, current_lots
SELECT ['zip', 'borough', NULL, 'city'][grouping(area, zip_code) + 1] AS area_level, area AS borough, zip_code,
    count(DISTINCT business_id) AS business_count, count(complaint) AS complaint_count, count(lot) AS lot_count,
    complaint_count / nullif(business_count, 0) AS complaints_per_business
FROM (
    SELECT *, coalesce(upper(borough), 'UNKNOWN') AS area FROM (
        SELECT borough, zip_code, business_id FROM active_licenses
        UNION ALL BY NAME SELECT borough, zip_code, 1 AS complaint FROM current_requests
        UNION ALL BY NAME SELECT borough, zip_code, 1 AS lot FROM current_lots
    )
)
WHERE zip_code IS NOT NULL GROUP BY ROLLUP (area, zip_code)
