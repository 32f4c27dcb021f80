-- uses: appended_requests
SELECT * FROM raw_requests WHERE partition_0 = '2026' UNION ALL SELECT * FROM appended_requests
