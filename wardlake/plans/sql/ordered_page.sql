SELECT row_number() OVER (ORDER BY updated_at, feed_id) AS row_position, feed_id, unique_key, status, updated_at
FROM request_feed WHERE updated_at > '1970-01-01T00:00:00.000'
QUALIFY row_position BETWEEN 201 AND 1200
