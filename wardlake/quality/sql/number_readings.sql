-- uses: raw_values, readable_patterns
SELECT dataset, column_name, value AS raw_value,
    nullif(nullif(try_cast(regexp_extract(value, number_pattern, 1) AS DOUBLE), 'inf'), '-inf') AS staged_value,
    row_count
FROM (SELECT dataset, column_name, value, count(*) AS row_count FROM raw_values GROUP BY ALL), readable_patterns
WHERE column_name IN ('numfloors', 'assessland', 'assesstot', 'latitude', 'longitude')
