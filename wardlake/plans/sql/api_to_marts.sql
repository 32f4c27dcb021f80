-- uses: ingest_actions, appended_requests, extract_licenses, extract_lots
-- The flagship, rebuilt in full from the raw tables as the ingest leaves them.
WITH new_licenses AS (
    SELECT * FROM extract_licenses WHERE (SELECT action FROM ingest_actions WHERE dataset = 'licenses') <> 'skip'
), new_lots AS (
    SELECT * FROM extract_lots WHERE (SELECT action FROM ingest_actions WHERE dataset = 'lots') <> 'skip'
), raw_licenses AS (
    SELECT * FROM main.raw_licenses ANTI JOIN new_licenses USING (partition_0) UNION ALL SELECT * FROM new_licenses
), raw_lots AS (
    SELECT * FROM main.raw_lots ANTI JOIN new_lots USING (partition_0) UNION ALL SELECT * FROM new_lots
), raw_requests AS (
    SELECT * FROM main.raw_requests UNION ALL SELECT * FROM appended_requests
)
SELECT * FROM ({{complaints_by_land_value}})
