-- uses: active_licenses
WITH steps AS (
    SELECT lag(later_year) OVER (ORDER BY later_year) AS earlier_year, later_year
    FROM (SELECT DISTINCT extract_date AS later_year FROM stage_licenses WHERE extract_date IS NOT NULL)
    QUALIFY earlier_year IS NOT NULL
), present AS (
    SELECT DISTINCT zip_code, business_id, extract_date FROM active_licenses WHERE business_id IS NOT NULL
)
SELECT zip_code, later_year AS extract_date, count(*) FILTER (a.extract_date IS NULL) AS entered,
    count(a.extract_date + b.extract_date) AS stayed, count(*) FILTER (b.extract_date IS NULL) AS exited,
    exited / nullif(stayed + exited, 0) AS exit_rate
FROM (SELECT * FROM present JOIN steps ON extract_date = earlier_year) AS a
FULL JOIN (SELECT * FROM present JOIN steps ON extract_date = later_year) AS b USING (zip_code, business_id, later_year)
GROUP BY zip_code, later_year
