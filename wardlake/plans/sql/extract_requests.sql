-- uses: request_records
SELECT *, '2026' AS partition_0 FROM request_records WHERE updated_at > '1970-01-01T00:00:00.000'
