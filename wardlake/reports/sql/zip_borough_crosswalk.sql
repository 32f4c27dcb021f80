-- uses: current_lots
SELECT zip_code, borough, (sum(count(*)) OVER zip)::BIGINT AS lot_count, count(*) / sum(count(*)) OVER zip AS lot_share
FROM current_lots
WHERE zip_code IS NOT NULL AND borough IS NOT NULL
GROUP BY zip_code, borough
WINDOW zip AS (PARTITION BY zip_code)
QUALIFY row_number() OVER (zip ORDER BY count(*) DESC, borough) = 1
