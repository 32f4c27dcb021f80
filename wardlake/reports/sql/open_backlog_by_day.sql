-- uses: current_requests
WITH spans AS (
    SELECT agency, created_at::DATE AS first_day, closed_at::DATE AS last_day FROM current_requests
    WHERE created_at IS NOT NULL AND (closed_at IS NULL OR closed_at >= created_at)
), busy_days AS (
    SELECT DISTINCT agency, unnest([first_day, last_day]) AS backlog_date FROM spans
)
SELECT busy_days.*, count(*) FILTER (first_day = backlog_date) AS opened,
    count(*) FILTER (last_day = backlog_date) AS closed,
    count(*) FILTER (last_day IS NULL OR last_day > backlog_date) AS backlog
FROM busy_days JOIN spans ON spans.agency IS NOT DISTINCT FROM busy_days.agency AND first_day <= backlog_date
GROUP BY ALL
