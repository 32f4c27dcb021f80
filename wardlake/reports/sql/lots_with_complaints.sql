-- uses: current_lots, current_requests
SELECT current_lots.*, coalesce(requests, 0) AS complaints
FROM current_lots LEFT JOIN (SELECT raw.bbl AS bbl, count(*) AS requests FROM current_requests GROUP BY ALL) USING (bbl)
WHERE bbl IS NOT NULL
