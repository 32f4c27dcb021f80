-- uses: newest_deliveries
SELECT request_id, agency, zip_code, created_at, (epoch_us(clock) - epoch_us(created_at)) // 86400000000 AS days_open
FROM (SELECT *, (SELECT max(received_at) FROM request_feed) AS clock FROM newest_deliveries)
WHERE closed_at IS NULL AND created_at < clock - INTERVAL 720 HOURS
