-- uses: raw_values, readable_patterns
SELECT dataset, column_name, value AS raw_value,
    try_cast(regexp_extract(value, time_pattern, 1) AS TIMESTAMP)::DATE AS staged_value,
    row_count
FROM (SELECT dataset, column_name, value, count(*) AS row_count FROM raw_values GROUP BY ALL), readable_patterns
WHERE column_name IN ('license_creation_date', 'lic_expir_dd')
