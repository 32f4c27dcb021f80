-- uses: complaints_by_land_value
SELECT zip_code, count(active_license_count) AS business_rows, count(complaint_count) AS complaint_rows,
    count(tax_lot_count) AS lot_rows, flagship_rows, count(DISTINCT upper(borough)) AS borough_count,
    coalesce(flagship_complaints - sum(complaint_count), 0)::BIGINT AS excess_complaints
FROM (FROM business_density_by_zip UNION ALL BY NAME FROM complaints_by_zip UNION ALL BY NAME FROM lot_profile_by_zip)
JOIN (
    SELECT zip_code, count(*) AS flagship_rows, sum(complaint_count) AS flagship_complaints
    FROM complaints_by_land_value GROUP BY ALL
) USING (zip_code)
GROUP BY zip_code, flagship_rows, flagship_complaints
HAVING greatest(business_rows, complaint_rows, lot_rows) > 1
