-- uses: newest_deliveries, current_requests
SELECT fed.agency,
    CASE WHEN landed.request_id IS NULL THEN 'missing'
        WHEN landed.raw.updated_at < fed.updated_at THEN 'outdated'
        WHEN landed.raw.updated_at > fed.updated_at THEN 'ahead'
        ELSE 'current' END AS standing,
    count(*) AS request_count,
    count(fed.closed_at) FILTER (landed.raw.updated_at < fed.updated_at AND landed.closed_at IS NULL) AS closed_since
FROM newest_deliveries AS fed LEFT JOIN current_requests AS landed ON fed.request_id = landed.request_id
GROUP BY ALL
