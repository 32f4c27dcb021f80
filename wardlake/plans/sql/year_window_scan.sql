-- uses: readable_patterns
SELECT feed_id, unique_key, created_date, complaint_type, incident_zip, status, updated_at, '2026' AS partition_0
FROM request_feed, readable_patterns
WHERE updated_at > '1970-01-01T00:00:00.000'
    AND year(try_cast(regexp_extract(created_date, time_pattern, 1) AS TIMESTAMP)) = 2026
