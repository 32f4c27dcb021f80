-- uses: stage_licenses
WITH states AS (
    SELECT * FROM stage_licenses WHERE license_number IS NOT NULL AND extract_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY license_number, extract_date ORDER BY business_id DESC, license_status DESC, zip_code DESC
    ) = 1
), breaks AS (
    SELECT *, lag((extract_date::BIGINT + 1, business_id, license_status, zip_code))
        OVER (PARTITION BY license_number ORDER BY extract_date)
        IS DISTINCT FROM (extract_date, business_id, license_status, zip_code) AS starts_period
    FROM states
)
SELECT license_number, min(extract_date) AS first_year, max(extract_date) AS last_year, business_id, license_status,
    zip_code, max(extract_date) = (SELECT max(extract_date) FROM stage_licenses) AS is_current
FROM (SELECT *, sum(starts_period::INT) OVER (PARTITION BY license_number ORDER BY extract_date) AS period FROM breaks)
GROUP BY license_number, period, business_id, license_status, zip_code
