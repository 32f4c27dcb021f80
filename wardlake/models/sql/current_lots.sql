-- uses: typed_lots, yearly_lots
SELECT * FROM yearly_lots QUALIFY row_number() OVER (PARTITION BY bbl ORDER BY extract_date DESC) = 1
UNION ALL
SELECT * FROM typed_lots WHERE bbl IS NULL
