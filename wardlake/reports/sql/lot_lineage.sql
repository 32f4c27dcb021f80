-- uses: current_lots
WITH RECURSIVE links AS (
    SELECT bbl AS child, raw.appbbl AS parent FROM current_lots WHERE raw.appbbl <> bbl
), walks (bbl, reached, visited) AS (
    SELECT bbl, bbl, [bbl] FROM current_lots WHERE bbl IS NOT NULL
    UNION ALL
    SELECT bbl, parent, list_append(visited, parent) FROM walks JOIN links ON child = reached
    WHERE NOT list_contains(visited, parent)
)
SELECT bbl, reached AS root_bbl, (len(visited) - 1)::INT AS depth,
    CASE WHEN reached IS NULL THEN 'loop' WHEN reached IN (SELECT bbl FROM current_lots) THEN 'complete'
        ELSE 'unknown_root' END AS lineage
FROM current_lots LEFT JOIN (SELECT * FROM walks ANTI JOIN links ON child = reached) USING (bbl)
WHERE bbl IS NOT NULL
