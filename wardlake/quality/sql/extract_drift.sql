-- uses: raw_values, readable_patterns
WITH counts AS (
    SELECT dataset, column_name, try_cast(regexp_extract(partition_0, whole_pattern, 1) AS INT) AS year, value,
        count(*) AS n
    FROM raw_values, readable_patterns
    WHERE year IS NOT NULL AND column_name IN (
        'license_status', 'business_category', 'address_borough', 'agency', 'complaint_type', 'status', 'borough',
        'landuse', 'zonedist1'
    )
    GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY dataset, column_name, year) AS share,
        dense_rank() OVER (PARTITION BY dataset ORDER BY year) AS step, [value] AS boxed
    FROM counts
)
SELECT dataset, column_name, max(later.year) AS extract_date,
    sum(later.n)::BIGINT AS row_count, sum(earlier.n)::BIGINT AS previous_row_count,
    count(*) - count(earlier.n) AS new_values, count(*) - count(later.n) AS vanished_values,
    sum(abs(coalesce(later.share, 0) - coalesce(earlier.share, 0))) / 2 AS shift
FROM shares AS later
FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM shares) AS earlier USING (dataset, column_name, step, boxed)
GROUP BY dataset, column_name, step
HAVING row_count > 0 AND previous_row_count > 0
