WITH zips AS (
    SELECT *, regexp_replace(raw, '[^0-9]', '', 'g') AS digits, nullif(left(digits, 5), '') AS clean
    FROM (
        SELECT 'licenses' AS dataset, address_zip AS raw FROM raw_licenses
        UNION ALL SELECT 'requests', incident_zip FROM raw_requests
        UNION ALL SELECT 'lots', zipcode FROM raw_lots
    )
)
SELECT dataset,
    CASE WHEN raw IS NULL THEN 'missing' WHEN digits = '' THEN 'no_digits' WHEN length(digits) < 5 THEN 'short'
        WHEN length(digits) > 5 THEN 'cut' WHEN raw = digits THEN 'clean' ELSE 'stripped' END AS shape,
    count(*) AS row_count, count(DISTINCT clean) AS zip_count, count(clean) - count(lot_zip) AS unmatched_rows
FROM zips LEFT JOIN (SELECT DISTINCT clean AS lot_zip FROM zips WHERE dataset = 'lots') ON lot_zip = clean
GROUP BY ALL
