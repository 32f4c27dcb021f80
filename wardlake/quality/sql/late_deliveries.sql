WITH starts AS (
    SELECT arrival_date, (SELECT max(updated_at) FROM request_feed WHERE received_at < arrival_date) AS cursor_at_start
    FROM (SELECT DISTINCT received_at::DATE AS arrival_date FROM request_feed)
)
SELECT arrival_date, cursor_at_start, count(*) AS delivery_count,
    count(*) FILTER (updated_at <= cursor_at_start) AS behind_count, behind_count / delivery_count AS behind_share
FROM request_feed JOIN starts ON received_at::DATE = arrival_date
GROUP BY arrival_date, cursor_at_start
