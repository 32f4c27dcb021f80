-- uses: typed_deliveries
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, borough,
    count(DISTINCT request_id) AS complaint_count
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOURS, created_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM typed_deliveries WHERE request_id IS NOT NULL AND created_at IS NOT NULL
)
GROUP BY ALL
