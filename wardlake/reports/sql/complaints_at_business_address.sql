-- uses: latest_active_licenses, current_requests
WITH premises AS (
    SELECT license_category, business_id,
        zip_code || '|' || nullif(trim(regexp_replace(upper(address_building), '[\s\x0B]+', ' ', 'g'), ' '), '')
            || ' ' || nullif(trim(regexp_replace(upper(address_street), '[\s\x0B]+', ' ', 'g'), ' '), '') AS address
    FROM latest_active_licenses WHERE business_id IS NOT NULL AND address IS NOT NULL
), complaints AS (
    SELECT row_number() OVER () AS complaint,
        zip_code || '|' || nullif(trim(regexp_replace(upper(raw.incident_address), '[\s\x0B]+', ' ', 'g'), ' '), '')
            AS address
    FROM current_requests
)
SELECT license_category, count(DISTINCT business_id) AS business_count, count(DISTINCT address) AS address_count,
    count(DISTINCT complaint) AS complaint_count, complaint_count / business_count AS complaints_per_business
FROM premises LEFT JOIN complaints USING (address) GROUP BY license_category
