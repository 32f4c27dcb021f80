-- uses: raw_values, readable_patterns
SELECT dataset, column_name, value AS raw_value,
    nullif(value, '') AS staged_value,
    row_count
FROM (SELECT dataset, column_name, value, count(*) AS row_count FROM raw_values GROUP BY ALL), readable_patterns
WHERE column_name = 'dba_trade_name'
