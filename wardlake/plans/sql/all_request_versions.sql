SELECT * FROM raw_requests UNION ALL BY NAME SELECT * FROM request_feed
