-- uses: complaints_per_business, lot_profile_by_zip
SELECT zip_code, coalesce(ratios.borough, lots.borough) AS borough,
    ratios.* EXCLUDE (zip_code, borough), lots.* EXCLUDE (zip_code, borough)
FROM complaints_per_business AS ratios FULL JOIN lot_profile_by_zip AS lots USING (zip_code)
