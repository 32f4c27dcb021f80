-- uses: monthly_complaints, stage_licenses
SELECT months.*, count(DISTINCT business_id) AS business_count,
    complaint_count / nullif(business_count, 0) AS complaints_per_business
FROM monthly_complaints AS months LEFT JOIN stage_licenses AS license
    ON license.zip_code = months.zip_code AND month_start BETWEEN license_created_date AND license_expiration_date
GROUP BY months.zip_code, month_start, complaint_count
