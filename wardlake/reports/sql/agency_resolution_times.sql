-- uses: current_requests
SELECT agency, complaint_type, count(*) AS request_count, count(took) AS resolved_count, avg(took) AS mean_hours,
    list(took ORDER BY took)[(count(took) + 1) // 2] AS median_hours,
    list(took ORDER BY took)[(9 * count(took) + 9) // 10] AS p90_hours
FROM (
    SELECT *, if(closed_at >= created_at, (epoch_us(closed_at) - epoch_us(created_at)) / 3600000000, NULL) AS took
    FROM current_requests
)
GROUP BY agency, complaint_type
