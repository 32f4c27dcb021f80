-- uses: yearly_lots
WITH steps AS (
    SELECT lag(later_year) OVER (ORDER BY later_year) AS earlier_year, later_year
    FROM (SELECT DISTINCT extract_date AS later_year FROM yearly_lots WHERE extract_date IS NOT NULL)
    QUALIFY earlier_year IS NOT NULL
), compared AS (
    SELECT bbl, later_year,
        CASE WHEN a.extract_date IS NULL THEN 'added' WHEN b.extract_date IS NULL THEN 'dropped' ELSE 'changed' END
            AS change,
        concat_ws(',',
            if(a.building_class IS DISTINCT FROM b.building_class, 'building_class', NULL),
            if(a.land_use_code IS DISTINCT FROM b.land_use_code, 'land_use_code', NULL),
            if(a.residential_units IS DISTINCT FROM b.residential_units, 'residential_units', NULL),
            if(a.year_built IS DISTINCT FROM b.year_built, 'year_built', NULL),
            if(a.zip_code IS DISTINCT FROM b.zip_code, 'zip_code', NULL)) AS differences
    FROM (SELECT * FROM yearly_lots JOIN steps ON extract_date = earlier_year) AS a
    FULL JOIN (SELECT * FROM yearly_lots JOIN steps ON extract_date = later_year) AS b
        USING (bbl, later_year)
)
SELECT bbl, later_year AS extract_date, change, if(change = 'changed', differences, NULL) AS changed_columns
FROM compared WHERE change <> 'changed' OR differences <> ''
