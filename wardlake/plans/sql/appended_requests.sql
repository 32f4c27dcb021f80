-- uses: extract_requests, ingest_actions
SELECT extract_requests.* FROM extract_requests
JOIN ingest_actions ON dataset = 'requests' AND (action = 'load' OR updated_at > last_cursor)
