-- uses: lots_with_complaints
SELECT zip_code, (row_number() OVER (PARTITION BY zip_code ORDER BY complaints DESC, bbl))::INT AS place, bbl,
    complaints AS complaint_count, year_built, residential_units,
    complaints / sum(complaints) OVER (PARTITION BY zip_code) AS zip_share
FROM lots_with_complaints WHERE zip_code IS NOT NULL AND complaints > 0 QUALIFY place <= 5
