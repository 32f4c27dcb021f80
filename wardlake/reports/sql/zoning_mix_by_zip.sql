-- uses: lots_with_complaints
SELECT zip_code, nullif(upper(regexp_extract(raw.zonedist1, '^\s*([A-Za-z]*)', 1)), '') AS zoning_class,
    count(*) AS lot_count, coalesce(sum(residential_units), 0)::BIGINT AS homes,
    sum(complaints)::BIGINT AS complaint_count,
    count(*) / sum(count(*)) OVER (PARTITION BY zip_code) AS lot_share,
    sum(complaints) / nullif(sum(sum(complaints)) OVER (PARTITION BY zip_code), 0) AS complaint_share
FROM lots_with_complaints
WHERE zip_code IS NOT NULL
GROUP BY zip_code, zoning_class
