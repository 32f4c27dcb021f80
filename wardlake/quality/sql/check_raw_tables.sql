SELECT 'licenses' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM raw_licenses
UNION ALL SELECT 'requests', count(*), count(*) > 0 FROM raw_requests
UNION ALL SELECT 'lots', count(*), count(*) > 0 FROM raw_lots
