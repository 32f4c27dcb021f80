-- uses: current_requests
SELECT complaint_type, request_count,
    first_value(complaint_type) OVER (PARTITION BY folded ORDER BY request_count DESC, complaint_type)
        AS usual_spelling,
    count(*) OVER (PARTITION BY folded) AS spelling_count
FROM (
    SELECT complaint_type, trim(regexp_replace(upper(complaint_type), '[\s\x0B]+', ' ', 'g'), ' ') AS folded,
        count(*) AS request_count
    FROM current_requests GROUP BY ALL
)
WHERE folded <> ''
QUALIFY spelling_count > 1
