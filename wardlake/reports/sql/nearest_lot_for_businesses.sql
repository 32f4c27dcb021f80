-- uses: business_sites, located_lots
WITH pairs AS (
    SELECT site.*, bbl, year_built, land_use_code,
        2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(lot.latitude - site.latitude) / 2), 2)
            + cos(radians(site.latitude)) * cos(radians(lot.latitude))
            * pow(sin(radians(lot.longitude - site.longitude) / 2), 2)))) AS distance_m
    FROM business_sites AS site JOIN located_lots AS lot
        ON lot.latitude BETWEEN site.latitude - 0.0025 AND site.latitude + 0.0025
    WHERE distance_m <= 250
)
SELECT * FROM business_sites LEFT JOIN pairs USING (business_id, latitude, longitude)
QUALIFY row_number() OVER (PARTITION BY business_id, latitude, longitude ORDER BY distance_m, bbl) = 1
