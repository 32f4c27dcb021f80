-- uses: current_requests
SELECT * EXCLUDE (raw) FROM current_requests
