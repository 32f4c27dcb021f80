-- uses: current_requests, newest_deliveries
SELECT * EXCLUDE (feed_id) FROM (
    SELECT * EXCLUDE (received_at, bbl) FROM newest_deliveries
    UNION ALL BY NAME
    SELECT * EXCLUDE (extract_date, raw), raw.updated_at AS updated_at
    FROM current_requests WHERE request_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC, feed_id DESC NULLS LAST) = 1
