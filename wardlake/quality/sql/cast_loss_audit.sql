-- uses: raw_values, readable_patterns
WITH readings AS (
    SELECT dataset, partition_0, column_name, value, count(*) AS copies, CASE
        WHEN column_name IN ('license_creation_date', 'lic_expir_dd', 'created_date', 'closed_date')
            THEN try_cast(regexp_extract(value, time_pattern, 1) AS TIMESTAMP) IS NOT NULL
        WHEN column_name IN ('yearbuilt', 'unitstotal', 'unitsres')
            THEN try_cast(regexp_extract(value, whole_pattern, 1) AS INT) IS NOT NULL
        WHEN column_name IN ('numfloors', 'assessland', 'assesstot', 'latitude', 'longitude')
            THEN coalesce(isfinite(try_cast(regexp_extract(value, number_pattern, 1) AS DOUBLE)), false)
        END AS is_read
    FROM raw_values, readable_patterns GROUP BY ALL
)
SELECT dataset, partition_0, column_name,
    sum(if(value IS NULL, copies, 0))::BIGINT AS null_count,
    sum(if(value IS NULL OR is_read, 0, copies))::BIGINT AS lost_count,
    sum(if(is_read, copies, 0))::BIGINT AS read_count,
    first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL AND NOT is_read) AS top_lost_value
FROM readings WHERE is_read IS NOT NULL GROUP BY ALL
