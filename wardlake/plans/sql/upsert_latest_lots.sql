-- uses: merge_lots
SELECT * FROM merge_lots WHERE bbl IS NOT NULL
