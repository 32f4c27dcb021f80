-- uses: yearly_requests
SELECT as_of_year, zip_code, borough, count(*) AS complaint_count,
    count(DISTINCT complaint_type) AS distinct_complaint_types
FROM (
    SELECT * FROM (SELECT * FROM yearly_requests UNION ALL SELECT * FROM typed_requests WHERE request_id IS NULL)
    JOIN (SELECT DISTINCT extract_date AS as_of_year FROM typed_requests) ON extract_date <= as_of_year
    QUALIFY request_id IS NULL OR row_number() OVER (PARTITION BY as_of_year, request_id ORDER BY extract_date DESC) = 1
)
WHERE zip_code IS NOT NULL GROUP BY ALL
