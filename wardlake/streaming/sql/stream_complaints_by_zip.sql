-- uses: newest_deliveries
SELECT zip_code, borough, count(*) AS complaint_count, count(DISTINCT complaint_type) AS distinct_complaint_types,
    count(*) - count(closed_at) AS open_count
FROM newest_deliveries WHERE zip_code IS NOT NULL GROUP BY ALL
