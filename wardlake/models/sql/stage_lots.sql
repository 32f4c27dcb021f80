-- uses: typed_lots
SELECT * EXCLUDE (raw) FROM typed_lots
