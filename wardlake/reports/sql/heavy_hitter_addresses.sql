-- uses: current_requests
SELECT * FROM (
    SELECT zip_code,
        nullif(trim(regexp_replace(upper(raw.incident_address), '[\s\x0B]+', ' ', 'g'), ' '), '') AS address,
        count(*) AS approx_count
    FROM current_requests GROUP BY ALL
)
WHERE zip_code IS NOT NULL AND address IS NOT NULL
QUALIFY 100 * approx_count >= 3 * sum(approx_count) OVER (PARTITION BY zip_code)
