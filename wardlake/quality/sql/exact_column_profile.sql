-- uses: raw_values
SELECT dataset, partition_0, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count, max(length(value)) AS max_length,
    count(DISTINCT value) AS distinct_values
FROM raw_values GROUP BY ALL
