-- uses: current_requests
SELECT zip_code, (row_number() OVER (PARTITION BY zip_code ORDER BY requests DESC, complaint_type))::INT AS place,
    complaint_type, requests AS complaint_count, requests / sum(requests) OVER (PARTITION BY zip_code) AS zip_share,
    zip_share / (sum(requests) OVER (PARTITION BY complaint_type) / sum(requests) OVER ()) AS city_lift
FROM (SELECT zip_code, complaint_type, count(*) AS requests FROM current_requests GROUP BY ALL)
WHERE zip_code IS NOT NULL AND complaint_type IS NOT NULL QUALIFY place <= 3
