-- uses: typed_deliveries, current_lots, active_licenses
SELECT feed_id, request_id, delivery.zip_code, lot.bbl IS NOT NULL AS lot_found, year_built, land_use_code,
    assessed_total_value, CASE WHEN delivery.zip_code IS NOT NULL THEN (
        SELECT count(DISTINCT business_id) FROM active_licenses WHERE zip_code = delivery.zip_code
    ) END AS zip_business_count
FROM typed_deliveries AS delivery LEFT JOIN current_lots AS lot ON lot.bbl = delivery.bbl
