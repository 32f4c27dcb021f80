-- uses: lots_with_complaints
WITH rated AS (
    SELECT zip_code, complaints, avg(complaints) OVER () AS city_rate,
        avg(complaints) OVER (
            PARTITION BY land_use_code,
                len(list_filter([0, 1, 3, 6, 20, 100], lambda bound: total_units >= bound)),
                len(list_filter([1, 1920, 1945, 1975, 2000], lambda bound: year_built >= bound))
        ) AS kind_rate
    FROM lots_with_complaints WHERE zip_code IS NOT NULL
)
SELECT zip_code, count(*) AS lot_count, sum(complaints)::BIGINT AS complaint_count,
    sum(kind_rate) AS expected_complaints, sum(kind_rate) / nullif(sum(city_rate), 0) AS building_factor,
    sum(complaints) / nullif(sum(kind_rate), 0) AS local_factor
FROM rated GROUP BY zip_code
