SELECT unique_key AS request_id, count(*) AS row_count FROM raw_requests
WHERE unique_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
