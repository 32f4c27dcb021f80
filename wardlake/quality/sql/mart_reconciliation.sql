-- uses: complaints_by_land_value
SELECT 'requests' AS dataset, (SELECT count(*) FROM raw_requests) AS raw_rows,
    (SELECT count(*) FROM raw_requests) - count(*) AS superseded_rows, count(*) - count(zip_code) AS no_zip_rows,
    (SELECT coalesce(sum(complaint_count), 0) FROM complaints_by_zip)::BIGINT AS mart_total,
    (SELECT coalesce(sum(complaint_count), 0) FROM complaints_by_land_value)::BIGINT AS flagship_total
FROM current_requests
UNION ALL
SELECT 'lots' AS dataset, (SELECT count(*) FROM raw_lots) AS raw_rows,
    (SELECT count(*) FROM raw_lots) - count(*) AS superseded_rows, count(*) - count(zip_code) AS no_zip_rows,
    (SELECT coalesce(sum(tax_lot_count), 0) FROM lot_profile_by_zip)::BIGINT AS mart_total,
    (SELECT coalesce(sum(tax_lot_count), 0) FROM complaints_by_land_value)::BIGINT AS flagship_total
FROM current_lots
