SELECT *, '2026' AS partition_0 FROM request_feed
