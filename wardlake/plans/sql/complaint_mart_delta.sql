-- uses: complaints_by_zip
WITH earlier AS (
    SELECT * FROM (SELECT * FROM yearly_requests UNION ALL SELECT * FROM typed_requests WHERE request_id IS NULL)
    WHERE extract_date IS NULL OR extract_date < (SELECT max(extract_date) FROM typed_requests)
    QUALIFY request_id IS NULL OR row_number() OVER (PARTITION BY request_id ORDER BY extract_date DESC) = 1
), sides AS (
    SELECT zip_code, borough, count(*) AS old_count, count(DISTINCT complaint_type) AS old_types
    FROM earlier WHERE zip_code IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT zip_code, borough, complaint_count AS new_count, distinct_complaint_types AS new_types FROM complaints_by_zip
)
SELECT zip_code, borough,
    CASE WHEN old_count IS NULL THEN 'insert' WHEN new_count IS NULL THEN 'delete' ELSE 'update' END AS change,
    old_count, new_count, old_types, new_types
FROM (SELECT zip_code, borough, max(COLUMNS('^(old|new)_')) FROM sides GROUP BY zip_code, borough)
WHERE old_count IS DISTINCT FROM new_count OR old_types IS DISTINCT FROM new_types
