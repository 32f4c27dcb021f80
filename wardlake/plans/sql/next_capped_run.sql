SELECT *, max(updated_at) OVER () AS resume_cursor FROM (
    SELECT * FROM request_feed WHERE updated_at > '1970-01-01T00:00:00.000'
    QUALIFY rank() OVER (ORDER BY updated_at) <= 500000
)
