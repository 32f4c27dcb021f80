-- uses: readable_patterns
SELECT
    license_nbr AS license_number, business_unique_id AS business_id, business_name,
    nullif(dba_trade_name, '') AS dba_name, business_category AS license_category, license_type, license_status,
    try_cast(regexp_extract(license_creation_date, time_pattern, 1) AS TIMESTAMP)::DATE AS license_created_date,
    try_cast(regexp_extract(lic_expir_dd, time_pattern, 1) AS TIMESTAMP)::DATE AS license_expiration_date,
    address_building, address_street_name AS address_street, address_city, address_state,
    nullif(left(regexp_replace(address_zip, '[^0-9]', '', 'g'), 5), '') AS zip_code, address_borough AS borough,
    nullif(nullif(try_cast(regexp_extract(latitude, number_pattern, 1) AS DOUBLE), 'inf'), '-inf') AS latitude,
    nullif(nullif(try_cast(regexp_extract(longitude, number_pattern, 1) AS DOUBLE), 'inf'), '-inf') AS longitude,
    try_cast(regexp_extract(partition_0, whole_pattern, 1) AS INT) AS extract_date
FROM raw_licenses, readable_patterns
