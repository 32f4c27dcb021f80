-- uses: landed_years
SELECT dataset, run_year, last_cursor, coalesce(row_count, 0) AS rows_before,
    CASE WHEN last_cursor IS NOT NULL THEN 'resume' WHEN row_count > 0 THEN 'skip' ELSE 'load' END AS action
FROM (SELECT unnest(['licenses', 'requests', 'lots']) AS dataset, '2026' AS run_year)
LEFT JOIN resume_tokens USING (dataset, run_year)
LEFT JOIN landed_years USING (dataset, run_year)
