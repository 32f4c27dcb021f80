-- uses: lots_with_complaints
SELECT decile, count(*) AS lot_count, min(assessed_total_value) AS min_value, max(assessed_total_value) AS max_value,
    coalesce(sum(residential_units), 0)::BIGINT AS homes, sum(complaints)::BIGINT AS complaint_count,
    complaint_count / lot_count AS complaints_per_lot
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY assessed_total_value) - 1) // count(*) OVER ())::INT AS decile
    FROM lots_with_complaints WHERE assessed_total_value > 0
)
GROUP BY decile
