-- uses: merge_requests, merge_lots, complaints_by_land_value
SELECT *, failures = 0 AS passed FROM (
    SELECT 'stage_licenses', 'business_id', 'not_null', count(*) - count(business_id) FROM stage_licenses
    UNION ALL
    SELECT 'stage_licenses', 'license_number', 'not_null', count(*) - count(license_number) FROM stage_licenses
    UNION ALL
    SELECT 'merge_requests', 'request_id', 'not_null', count(*) - count(request_id) FROM merge_requests
    UNION ALL
    SELECT 'merge_lots', 'bbl', 'not_null', count(*) - count(bbl) FROM merge_lots
    UNION ALL
    SELECT 'business_density_by_zip', 'zip_code', 'not_null', count(*) - count(zip_code) FROM business_density_by_zip
    UNION ALL
    SELECT 'complaints_by_zip', 'zip_code', 'not_null', count(*) - count(zip_code) FROM complaints_by_zip
    UNION ALL
    SELECT 'lot_profile_by_zip', 'zip_code', 'not_null', count(*) - count(zip_code) FROM lot_profile_by_zip
    UNION ALL
    SELECT 'complaints_per_business', 'zip_code', 'not_null', count(*) - count(zip_code) FROM complaints_per_business
    UNION ALL
    SELECT 'complaints_by_land_value', 'zip_code', 'not_null', count(*) - count(zip_code) FROM complaints_by_land_value
    UNION ALL
    SELECT 'merge_requests', 'request_id', 'unique', count(request_id)
    FROM (SELECT request_id FROM merge_requests GROUP BY ALL HAVING count(*) > 1)
) AS checks (model, column_name, test, failures)
