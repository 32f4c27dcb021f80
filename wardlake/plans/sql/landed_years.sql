SELECT 'licenses' AS dataset, partition_0 AS run_year, count(*) AS row_count FROM raw_licenses GROUP BY ALL
UNION ALL SELECT 'requests', partition_0, count(*) FROM raw_requests GROUP BY ALL
UNION ALL SELECT 'lots', partition_0, count(*) FROM raw_lots GROUP BY ALL
