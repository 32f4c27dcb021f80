-- uses: typed_requests, yearly_requests
SELECT * FROM yearly_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY extract_date DESC) = 1
UNION ALL
SELECT * FROM typed_requests WHERE request_id IS NULL
