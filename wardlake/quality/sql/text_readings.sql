-- uses: raw_values, readable_patterns
SELECT dataset, column_name, value AS raw_value,
    value AS staged_value,
    row_count
FROM (SELECT dataset, column_name, value, count(*) AS row_count FROM raw_values GROUP BY ALL), readable_patterns
WHERE CASE dataset
    WHEN 'licenses' THEN column_name IN (
        'license_nbr', 'business_unique_id', 'business_name', 'business_category', 'license_type', 'license_status',
        'address_building', 'address_street_name', 'address_city', 'address_state', 'address_borough')
    WHEN 'requests' THEN column_name IN (
        'unique_key', 'agency', 'agency_name', 'complaint_type', 'descriptor', 'borough', 'status')
    ELSE column_name IN ('bbl', 'landuse', 'bldgclass') END
