-- uses: served_records
WITH known AS (
    SELECT dataset, if(column_name = 'updated_at', ':updated_at', column_name) AS field_name, true AS is_known
    FROM (
        SELECT 'licenses' AS dataset, column_name FROM (DESCRIBE raw_licenses)
        UNION ALL SELECT 'requests', column_name FROM (DESCRIBE raw_requests)
        UNION ALL SELECT 'lots', column_name FROM (DESCRIBE raw_lots)
    )
    WHERE column_name <> 'partition_0'
), kinds AS (
    SELECT dataset, field_name, CASE json_type(record -> ('/' || field_name))
        WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'string' ELSE 'number' END AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(record))) AS field_name FROM served_records)
    WHERE dataset IN ('licenses', 'requests', 'lots')
), served AS (
    SELECT dataset, field_name, count(*) AS present, count(kind) AS filled,
        string_agg(DISTINCT kind, ',' ORDER BY kind) AS value_kinds
    FROM kinds GROUP BY ALL
)
SELECT dataset, field_name,
    CASE WHEN is_known IS NULL THEN 'added' WHEN present IS NULL THEN 'missing' ELSE 'kept' END AS change,
    coalesce(present, 0) AS present_count, coalesce(filled, 0) AS filled_count, value_kinds
FROM known FULL JOIN served USING (dataset, field_name)
