SELECT dataset, partition_0, key_value, sum(copies)::BIGINT AS row_count, count(*) AS version_count
FROM (
    SELECT 'licenses' AS dataset, license_nbr AS key_value, *, count(*) AS copies FROM raw_licenses GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'requests' AS dataset, unique_key AS key_value, *, count(*) AS copies FROM raw_requests GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'lots' AS dataset, bbl AS key_value, *, count(*) AS copies FROM raw_lots GROUP BY ALL
)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING sum(copies) > 1
