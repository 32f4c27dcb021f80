-- One row per raw row and column.
SELECT 'licenses' AS dataset, partition_0, column_name, value
FROM raw_licenses UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (partition_0))))
UNION ALL
SELECT 'requests' AS dataset, partition_0, column_name, value
FROM raw_requests UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (partition_0))))
UNION ALL
SELECT 'lots' AS dataset, partition_0, column_name, value
FROM raw_lots UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (partition_0))))
