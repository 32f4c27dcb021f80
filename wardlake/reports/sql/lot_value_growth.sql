-- uses: yearly_lots
SELECT b.zip_code, b.extract_date, count(*) AS matched_lots,
    sum(b.assessed_total_value) / sum(a.assessed_total_value) AS value_index,
    median(b.assessed_total_value / a.assessed_total_value) AS median_ratio,
    coalesce(sum(b.residential_units::BIGINT - a.residential_units), 0)::BIGINT AS homes_added
FROM yearly_lots AS a JOIN yearly_lots AS b ON b.bbl = a.bbl AND b.extract_date = a.extract_date::BIGINT + 1
WHERE a.assessed_total_value > 0 AND b.assessed_total_value > 0 AND b.zip_code IS NOT NULL GROUP BY ALL
