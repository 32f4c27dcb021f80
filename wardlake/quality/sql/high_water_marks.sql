-- uses: stage_licenses, typed_requests, typed_lots
WITH latest AS (
    SELECT * FROM (
        SELECT 'requests' AS dataset, extract_date, raw.updated_at AS updated_at FROM typed_requests
        UNION ALL SELECT 'licenses', extract_date, NULL FROM stage_licenses
        UNION ALL SELECT 'lots', extract_date, NULL FROM typed_lots
    )
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY dataset)
), marks AS (
    SELECT dataset, max(extract_date) AS latest_year, count(extract_date) AS latest_rows,
        max(updated_at) AS landed_cursor
    FROM (SELECT unnest(['licenses', 'requests', 'lots']) AS dataset) LEFT JOIN latest USING (dataset) GROUP BY ALL
)
SELECT marks.*, last_cursor AS saved_cursor
FROM marks LEFT JOIN resume_tokens AS token ON token.dataset = marks.dataset AND run_year = latest_year::VARCHAR
