-- uses: current_requests
WITH daily AS (
    SELECT zip_code, spike_date, sum(requests)::BIGINT AS complaint_count,
        first(complaint_type ORDER BY requests DESC, complaint_type) FILTER (complaint_type IS NOT NULL) AS leading_type
    FROM (
        SELECT zip_code, created_at::DATE AS spike_date, complaint_type, count(*) AS requests
        FROM current_requests WHERE zip_code IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT this.zip_code, this.spike_date, this.complaint_count, coalesce(sum(past.complaint_count), 0) / 28 AS baseline,
    this.leading_type
FROM daily AS this LEFT JOIN daily AS past
    ON past.zip_code = this.zip_code AND past.spike_date BETWEEN this.spike_date - 28 AND this.spike_date - 1
WHERE this.complaint_count >= 5
GROUP BY ALL HAVING 7 * this.complaint_count >= coalesce(sum(past.complaint_count), 0)
