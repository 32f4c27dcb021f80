-- uses: typed_deliveries
SELECT * FROM typed_deliveries WHERE request_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC, feed_id DESC) = 1
