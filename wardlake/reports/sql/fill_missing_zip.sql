-- uses: located_requests, located_lots
WITH donors AS (
    SELECT bbl, zip_code FROM current_lots WHERE length(zip_code) = 5 AND zip_code <> '00000'
), offers AS (
    SELECT request_id, 'lot' AS method, donors.*, -1 AS distance
    FROM current_requests JOIN donors ON donors.bbl = raw.bbl
    UNION ALL
    SELECT request_id, 'nearest', lot.bbl, lot.zip_code,
        2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(lot.latitude - request.latitude) / 2), 2)
            + cos(radians(request.latitude)) * cos(radians(lot.latitude))
            * pow(sin(radians(lot.longitude - request.longitude) / 2), 2)))) AS distance
    FROM located_requests AS request JOIN located_lots AS lot
        ON lot.latitude BETWEEN request.latitude - 0.0025 AND request.latitude + 0.0025
    WHERE request.zip_code IS NULL AND lot.bbl IN (SELECT bbl FROM donors) AND distance <= 250
)
SELECT request_id, coalesce(method, 'none') AS method, bbl AS donor_bbl, offers.zip_code
FROM current_requests LEFT JOIN offers USING (request_id)
WHERE request_id IS NOT NULL AND current_requests.zip_code IS NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance, bbl) = 1
