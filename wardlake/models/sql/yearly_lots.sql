-- uses: typed_lots
-- The winning version of each lot within each extract. Nulls sort last.
SELECT * FROM typed_lots
WHERE bbl IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bbl, extract_date
    ORDER BY raw.zipcode DESC, raw.borough DESC, raw.yearbuilt DESC, raw.landuse DESC,
        raw.bldgclass DESC, raw.numfloors DESC, raw.unitstotal DESC, raw.unitsres DESC,
        raw.assessland DESC, raw.assesstot DESC, raw.latitude DESC, raw.longitude DESC,
        raw.zonedist1 DESC, raw.appbbl DESC, raw.appdate DESC
) = 1
