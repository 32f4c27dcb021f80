-- uses: active_licenses, current_requests
WITH years AS (
    SELECT zip_code, report_year, count(DISTINCT business_id) AS business_count, count(complaint) AS complaint_count,
        complaint_count / nullif(business_count, 0) AS complaints_per_business
    FROM (
        SELECT zip_code, extract_date AS report_year, business_id FROM active_licenses WHERE business_id IS NOT NULL
        UNION ALL BY NAME SELECT zip_code, year(created_at)::INT AS report_year, 1 AS complaint FROM current_requests
    )
    WHERE zip_code IS NOT NULL AND report_year IS NOT NULL GROUP BY zip_code, report_year
)
SELECT years.*, earlier.complaints_per_business AS prior_ratio
FROM years
LEFT JOIN years AS earlier ON earlier.zip_code = years.zip_code AND earlier.report_year = years.report_year - 1
