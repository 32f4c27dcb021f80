-- uses: served_records
SELECT
    record ->> 'license_nbr' AS license_nbr,
    record ->> 'business_unique_id' AS business_unique_id,
    record ->> 'business_name' AS business_name,
    record ->> 'dba_trade_name' AS dba_trade_name,
    record ->> 'business_category' AS business_category,
    record ->> 'license_type' AS license_type,
    record ->> 'license_status' AS license_status,
    record ->> 'license_creation_date' AS license_creation_date,
    record ->> 'lic_expir_dd' AS lic_expir_dd,
    record ->> 'address_building' AS address_building,
    record ->> 'address_street_name' AS address_street_name,
    record ->> 'address_city' AS address_city,
    record ->> 'address_state' AS address_state,
    record ->> 'address_zip' AS address_zip,
    record ->> 'address_borough' AS address_borough,
    record ->> 'latitude' AS latitude,
    record ->> 'longitude' AS longitude,
    record ->> 'contact_phone' AS contact_phone,
    '2026' AS partition_0
FROM served_records WHERE dataset = 'licenses'
