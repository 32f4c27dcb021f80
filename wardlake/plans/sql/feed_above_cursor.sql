SELECT * FROM request_feed WHERE updated_at > '1970-01-01T00:00:00.000'
