-- uses: readable_patterns
-- Every raw lot with its staged columns, and the raw row itself as `raw`.
SELECT
    bbl, nullif(left(regexp_replace(zipcode, '[^0-9]', '', 'g'), 5), '') AS zip_code,
    coalesce(
        MAP {'MN': 'MANHATTAN', 'BX': 'BRONX', 'BK': 'BROOKLYN', 'QN': 'QUEENS', 'SI': 'STATEN ISLAND'}[upper(borough)],
        upper(borough)
    ) AS borough,
    try_cast(regexp_extract(yearbuilt, whole_pattern, 1) AS INT) AS year_built,
    landuse AS land_use_code, bldgclass AS building_class,
    nullif(nullif(try_cast(regexp_extract(numfloors, number_pattern, 1) AS DOUBLE), 'inf'), '-inf') AS floor_count,
    try_cast(regexp_extract(unitstotal, whole_pattern, 1) AS INT) AS total_units,
    try_cast(regexp_extract(unitsres, whole_pattern, 1) AS INT) AS residential_units,
    nullif(nullif(try_cast(regexp_extract(assessland, number_pattern, 1) AS DOUBLE), 'inf'), '-inf')
        AS assessed_land_value,
    nullif(nullif(try_cast(regexp_extract(assesstot, number_pattern, 1) AS DOUBLE), 'inf'), '-inf')
        AS assessed_total_value,
    nullif(nullif(try_cast(regexp_extract(latitude, number_pattern, 1) AS DOUBLE), 'inf'), '-inf') AS latitude,
    nullif(nullif(try_cast(regexp_extract(longitude, number_pattern, 1) AS DOUBLE), 'inf'), '-inf') AS longitude,
    try_cast(regexp_extract(partition_0, whole_pattern, 1) AS INT) AS extract_date,
    raw
FROM raw_lots AS raw, readable_patterns
