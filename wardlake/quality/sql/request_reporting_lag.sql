-- uses: stage_requests
SELECT created_year, extract_date, count(*) AS new_requests,
    sum(count(*)) OVER (PARTITION BY created_year ORDER BY extract_date)
        / sum(count(*)) OVER (PARTITION BY created_year) AS known_share
FROM (
    SELECT year(min(created_at))::INT AS created_year, min(extract_date) AS extract_date
    FROM stage_requests WHERE request_id IS NOT NULL GROUP BY request_id
)
WHERE created_year IS NOT NULL AND extract_date IS NOT NULL
GROUP BY created_year, extract_date
