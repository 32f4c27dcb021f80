-- uses: readable_patterns
-- Every raw request with its staged columns, and the raw row itself as `raw`.
SELECT
    unique_key AS request_id,
    try_cast(regexp_extract(created_date, time_pattern, 1) AS TIMESTAMP) AS created_at,
    try_cast(regexp_extract(closed_date, time_pattern, 1) AS TIMESTAMP) AS closed_at,
    agency, agency_name, complaint_type, descriptor AS complaint_descriptor,
    nullif(left(regexp_replace(incident_zip, '[^0-9]', '', 'g'), 5), '') AS zip_code, borough, status AS request_status,
    nullif(nullif(try_cast(regexp_extract(latitude, number_pattern, 1) AS DOUBLE), 'inf'), '-inf') AS latitude,
    nullif(nullif(try_cast(regexp_extract(longitude, number_pattern, 1) AS DOUBLE), 'inf'), '-inf') AS longitude,
    try_cast(regexp_extract(partition_0, whole_pattern, 1) AS INT) AS extract_date,
    raw
FROM raw_requests AS raw, readable_patterns
