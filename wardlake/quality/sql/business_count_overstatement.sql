-- uses: active_licenses
SELECT zip_code, count(DISTINCT business_id) AS business_count,
    count(DISTINCT business_id) FILTER (extract_date = latest) AS still_active,
    count(DISTINCT business_id) FILTER (
        extract_date = latest AND (year(license_expiration_date) < latest) IS NOT TRUE
    ) AS unexpired,
    1 - unexpired / business_count AS gone_share
FROM active_licenses, (SELECT max(extract_date) AS latest FROM stage_licenses)
WHERE business_id IS NOT NULL
GROUP BY zip_code
