-- uses: served_records
SELECT
    record ->> 'bbl' AS bbl,
    record ->> 'zipcode' AS zipcode,
    record ->> 'borough' AS borough,
    record ->> 'yearbuilt' AS yearbuilt,
    record ->> 'landuse' AS landuse,
    record ->> 'bldgclass' AS bldgclass,
    record ->> 'numfloors' AS numfloors,
    record ->> 'unitstotal' AS unitstotal,
    record ->> 'unitsres' AS unitsres,
    record ->> 'assessland' AS assessland,
    record ->> 'assesstot' AS assesstot,
    record ->> 'latitude' AS latitude,
    record ->> 'longitude' AS longitude,
    record ->> 'zonedist1' AS zonedist1,
    record ->> 'appbbl' AS appbbl,
    record ->> 'appdate' AS appdate,
    '2026' AS partition_0
FROM served_records WHERE dataset = 'lots'
