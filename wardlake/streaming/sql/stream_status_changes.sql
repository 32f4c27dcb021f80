WITH versions AS (
    SELECT unique_key AS request_id, updated_at, upper(status) AS state FROM request_feed
    WHERE unique_key IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key, updated_at ORDER BY feed_id DESC) = 1
)
SELECT request_id, count(*) AS version_count, arg_min(state, updated_at) AS first_status,
    arg_max(state, updated_at) AS last_status, count(*) FILTER (state <> previous) AS change_count,
    count(*) FILTER (state <> previous AND previous = 'CLOSED') AS reopen_count
FROM (SELECT *, lag(state) OVER (PARTITION BY request_id ORDER BY updated_at) AS previous FROM versions)
GROUP BY request_id
