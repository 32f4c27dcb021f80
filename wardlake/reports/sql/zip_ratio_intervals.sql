-- uses: zip_scorecard
WITH zips AS (
    SELECT zip_code, business_count, complaint_count, complaints_per_business
    FROM zip_scorecard WHERE complaints_per_business > 0
)
SELECT zips.*,
    exp(ln(complaints_per_business) - 1.96 * sqrt(1 / complaint_count + 1 / business_count)) AS ratio_low,
    exp(ln(complaints_per_business) + 1.96 * sqrt(1 / complaint_count + 1 / business_count)) AS ratio_high,
    city_ratio,
    CASE WHEN city_ratio BETWEEN ratio_low AND ratio_high THEN 'unclear'
        ELSE if(complaints_per_business > city_ratio, 'above', 'below') END AS verdict
FROM zips, (SELECT sum(complaint_count) / sum(business_count) AS city_ratio FROM zips)
