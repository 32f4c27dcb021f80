-- uses: current_requests
SELECT zip_code, borough, count(*) AS complaint_count, count(DISTINCT complaint_type) AS distinct_complaint_types
FROM current_requests WHERE zip_code IS NOT NULL GROUP BY ALL
