-- uses: current_requests
WITH gaps AS (
    SELECT raw.bbl AS bbl, complaint_type, created_at, closed_at,
        created_at > lag(created_at) OVER (PARTITION BY raw.bbl, complaint_type ORDER BY created_at)
            + INTERVAL 168 HOURS AS after_gap
    FROM current_requests WHERE raw.bbl IS NOT NULL AND complaint_type IS NOT NULL AND created_at IS NOT NULL
)
SELECT bbl, complaint_type, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS complaint_count,
    count(*) - count(closed_at) AS open_count
FROM (
    SELECT *, sum(if(after_gap, 1, 0)) OVER (PARTITION BY bbl, complaint_type ORDER BY created_at) AS episode FROM gaps
)
GROUP BY bbl, complaint_type, episode HAVING count(*) > 1
