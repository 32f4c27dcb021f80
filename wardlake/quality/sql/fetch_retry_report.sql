-- uses: judged_responses
SELECT dataset, page_id, count(*) AS response_count, count(*) - count(records) AS failed_count,
    coalesce(min(turn) FILTER (records IS NOT NULL), count(*)) - 1 AS retries,
    CASE WHEN count(records) = 0 THEN 'lost'
        WHEN retries > if(dataset IN ('requests', 'lots'), 2, 5) THEN 'over_budget' ELSE 'recovered' END AS outcome,
    arg_min(len(records), turn) FILTER (records IS NOT NULL) AS record_count
FROM (SELECT *, row_number() OVER (PARTITION BY dataset, page_id ORDER BY response_id) AS turn FROM judged_responses)
GROUP BY dataset, page_id HAVING failed_count > 0
