-- uses: stage_licenses, stage_requests, stage_lots
SELECT *, failures = 0 AS passed FROM (
    SELECT 'licenses', 'license_number', 'not_null', count(*) - count(license_number) FROM stage_licenses
    UNION ALL
    SELECT 'requests', 'request_id', 'not_null', count(*) - count(request_id) FROM stage_requests
    UNION ALL
    SELECT 'lots', 'bbl', 'not_null', count(*) - count(bbl) FROM stage_lots
) AS checks (model, column_name, test, failures)
