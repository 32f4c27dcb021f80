-- uses: zip_scorecard
WITH points AS (
    SELECT driver, x, complaints_per_business AS y
    FROM (SELECT * REPLACE (homes::DOUBLE AS homes) FROM zip_scorecard)
    UNPIVOT (x FOR driver IN (businesses_per_lot, mean_year_built, mean_assessed_value, homes))
    WHERE y IS NOT NULL
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY driver ORDER BY x) + (count(*) OVER (PARTITION BY driver, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY driver ORDER BY y) + (count(*) OVER (PARTITION BY driver, y) - 1) / 2 AS y_rank
    FROM points
)
SELECT driver, count(x) AS zip_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
    if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
FROM (SELECT unnest(['businesses_per_lot', 'mean_year_built', 'mean_assessed_value', 'homes']) AS driver)
LEFT JOIN ranked USING (driver) GROUP BY driver
