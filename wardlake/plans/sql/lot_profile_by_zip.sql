-- uses: current_lots
SELECT zip_code, borough, count(*) AS tax_lot_count, trunc(avg(year_built))::BIGINT AS avg_year_built,
    avg(assessed_total_value) AS avg_assessed_total_value, sum(residential_units)::BIGINT AS total_residential_units
FROM current_lots WHERE zip_code IS NOT NULL GROUP BY ALL
