-- uses: business_density_by_zip, complaints_by_zip
SELECT zip_code, coalesce(business_density_by_zip.borough, complaints_by_zip.borough) AS borough,
    coalesce(active_license_count, 0) AS active_license_count, coalesce(complaint_count, 0) AS complaint_count,
    (complaint_count // nullif(active_license_count, 0))::DOUBLE AS complaints_per_business
FROM business_density_by_zip FULL JOIN complaints_by_zip USING (zip_code)
