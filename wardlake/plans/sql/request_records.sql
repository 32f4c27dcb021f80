-- uses: served_records
SELECT
    record ->> 'unique_key' AS unique_key,
    record ->> 'created_date' AS created_date,
    record ->> 'closed_date' AS closed_date,
    record ->> 'agency' AS agency,
    record ->> 'agency_name' AS agency_name,
    record ->> 'complaint_type' AS complaint_type,
    record ->> 'descriptor' AS descriptor,
    record ->> 'incident_zip' AS incident_zip,
    record ->> 'borough' AS borough,
    record ->> 'status' AS status,
    record ->> 'latitude' AS latitude,
    record ->> 'longitude' AS longitude,
    record ->> 'bbl' AS bbl,
    record ->> 'incident_address' AS incident_address,
    record ->> 'resolution_description' AS resolution_description,
    record ->> ':updated_at' AS updated_at
FROM served_records WHERE dataset = 'requests'
