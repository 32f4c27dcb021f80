-- uses: current_requests, typed_requests, readable_patterns
WITH extracts AS (
    SELECT extract_date, max(try_cast(regexp_extract(raw.updated_at, time_pattern, 1) AS TIMESTAMP)) AS seen_until
    FROM typed_requests, readable_patterns GROUP BY ALL
), ages AS (
    SELECT agency, coalesce(closed_at, greatest(seen_until, created_at))::DATE - created_at::DATE AS age,
        count(*) AS requests, count(closed_at) AS closed
    FROM current_requests LEFT JOIN extracts USING (extract_date)
    WHERE created_at IS NOT NULL AND (closed_at < created_at) IS NOT TRUE GROUP BY ALL
), steps AS (
    SELECT *, closed / (
        SELECT sum(requests) FROM ages WHERE agency IS NOT DISTINCT FROM step.agency AND age >= step.age
    ) AS hazard
    FROM ages AS step
)
SELECT agency, horizon_days, sum(requests)::BIGINT AS request_count,
    coalesce(product(1 - hazard) FILTER (age <= horizon_days), 1) AS still_open_share
FROM (SELECT *, unnest([1, 7, 30, 90, 365]) AS horizon_days FROM steps)
GROUP BY ALL
