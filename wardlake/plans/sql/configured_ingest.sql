-- uses: readable_patterns
WITH RECURSIVE wanted AS (
    SELECT 'licenses' AS dataset, NULL AS cursor, 1 AS cap FROM raw_licenses
    UNION ALL
    SELECT 'requests', updated_at, (SELECT least(500000, (count(*) + 2) // 3) FROM request_feed)
    FROM request_feed, readable_patterns
    WHERE updated_at > '1970-01-01T00:00:00.000'
        AND year(try_cast(regexp_extract(created_date, time_pattern, 1) AS TIMESTAMP)) = 2026
    UNION ALL
    SELECT 'lots', appdate, (SELECT least(1000000, (count(*) + 9) // 10) FROM raw_lots) FROM raw_lots
), positions AS (
    SELECT dataset, cursor, cap, count(*) AS tied,
        (sum(count(*)) OVER (PARTITION BY dataset ORDER BY cursor NULLS FIRST))::BIGINT AS through,
        sum(count(*)) OVER (PARTITION BY dataset) AS all_rows
    FROM wanted GROUP BY dataset, cursor, cap
), runs (dataset, run_number, rows_landed, end_cursor, total_rows) AS (
    SELECT DISTINCT dataset, 0, 0::BIGINT, '', 0::BIGINT FROM positions
    UNION ALL
    SELECT dataset, run_number + 1, through - total_rows, cursor, through
    FROM runs JOIN positions USING (dataset)
    WHERE through > total_rows AND least(total_rows + cap, all_rows) BETWEEN through - tied + 1 AND through
)
SELECT * FROM runs WHERE run_number > 0
