-- uses: landed_years
SELECT dataset, run_year, row_count IS NOT NULL AS present, last_cursor IS NOT NULL AS unfinished
FROM (
    SELECT unnest(['licenses', 'requests', 'lots']) AS dataset, run_year
    FROM (SELECT run_year FROM landed_years UNION SELECT run_year FROM resume_tokens UNION SELECT '2026')
)
LEFT JOIN landed_years USING (dataset, run_year)
LEFT JOIN resume_tokens USING (dataset, run_year)
