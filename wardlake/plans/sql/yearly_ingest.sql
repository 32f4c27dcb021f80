-- uses: appended_requests, ingest_actions, landed_years
WITH loads AS (
    SELECT *,
        CASE WHEN action = 'skip' THEN 0
            WHEN dataset = 'requests' THEN (SELECT count(*) FROM appended_requests)
            ELSE (SELECT count(*) FROM served_records WHERE dataset = run.dataset) END AS rows_landed,
        CASE WHEN action = 'skip' THEN 0 ELSE (
            SELECT count(DISTINCT page_id) - count(DISTINCT page_id) FILTER (records IS NOT NULL)
            FROM judged_responses WHERE dataset = run.dataset
        ) END AS lost_pages
    FROM ingest_actions AS run
)
SELECT dataset, run_year, action, rows_before, rows_landed,
    rows_landed + if(dataset = 'requests' OR rows_landed = 0, rows_before, 0) AS rows_after, lost_pages
FROM loads
UNION ALL
SELECT dataset, run_year, 'keep', row_count, 0, row_count, 0 FROM landed_years WHERE run_year <> '2026'
