-- uses: judged_responses
SELECT dataset, page_id, response_id, unnest(records) AS record
FROM (
    SELECT * FROM judged_responses WHERE records IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset, page_id ORDER BY response_id) = 1
)
