-- uses: typed_lots
SELECT 'lots' AS dataset, 'borough' AS column_name, raw.borough AS raw_value, borough AS staged_value,
    count(*) AS row_count
FROM typed_lots GROUP BY ALL
