-- uses: merge_requests
SELECT * FROM merge_requests WHERE zip_code IS NOT NULL
