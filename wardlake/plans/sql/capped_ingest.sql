WITH RECURSIVE positions AS (
    SELECT updated_at, count(*) AS tied, (sum(count(*)) OVER (ORDER BY updated_at))::BIGINT AS through
    FROM request_feed WHERE updated_at > '1970-01-01T00:00:00.000' GROUP BY updated_at
), runs (run_number, start_cursor, end_cursor, rows_landed, total_rows) AS (
    SELECT 0, '', '1970-01-01T00:00:00.000', 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT run_number + 1, end_cursor, updated_at, through - total_rows, through
    FROM runs JOIN positions ON through > total_rows AND least(
        total_rows + (SELECT least(500000, (count(*) + 3) // 4) FROM request_feed), (SELECT max(through) FROM positions)
    ) BETWEEN through - tied + 1 AND through
)
SELECT * FROM runs WHERE run_number > 0
