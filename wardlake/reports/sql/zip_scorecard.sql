-- uses: active_licenses, current_requests, current_lots
WITH facts AS (
    SELECT zip_code, business_id FROM active_licenses
    UNION ALL BY NAME SELECT zip_code, 1 AS complaint FROM current_requests
    UNION ALL BY NAME SELECT zip_code, 1 AS lot, residential_units, year_built, assessed_total_value FROM current_lots
), zips AS (
    SELECT zip_code, count(DISTINCT business_id) AS business_count, count(complaint) AS complaint_count,
        count(lot) AS lot_count, coalesce(sum(residential_units), 0)::BIGINT AS homes,
        complaint_count / nullif(business_count, 0) AS complaints_per_business,
        business_count / nullif(lot_count, 0) AS businesses_per_lot,
        avg(year_built) FILTER (year_built > 0) AS mean_year_built, avg(assessed_total_value) AS mean_assessed_value
    FROM facts WHERE zip_code IS NOT NULL GROUP BY zip_code
)
SELECT *, if(complaints_per_business IS NULL, NULL, rank() OVER (ORDER BY complaints_per_business DESC)) AS ratio_rank
FROM zips
