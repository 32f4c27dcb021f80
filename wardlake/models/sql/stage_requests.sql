-- uses: typed_requests
SELECT * EXCLUDE (raw) FROM typed_requests
