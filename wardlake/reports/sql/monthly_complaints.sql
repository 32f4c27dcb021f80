-- uses: current_requests
SELECT zip_code, date_trunc('month', created_at)::DATE AS month_start, count(*) AS complaint_count
FROM current_requests WHERE zip_code IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
