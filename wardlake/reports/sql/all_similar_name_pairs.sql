-- uses: stage_licenses
WITH names AS (
    SELECT zip_code, business_id, min(folded) AS name
    FROM (
        SELECT *, trim(regexp_replace(upper(business_name), '[\s\x0B]+', ' ', 'g'), ' ') AS folded FROM stage_licenses
    )
    WHERE zip_code IS NOT NULL AND business_id IS NOT NULL AND length(folded) >= 3 GROUP BY ALL
), pieces AS (
    SELECT *, list_distinct(list_transform(range(1, length(name) - 1), lambda i: substring(name, i, 3))) AS pieces
    FROM names
)
SELECT zip_code, a.business_id AS business_a, b.business_id AS business_b,
    len(list_intersect(a.pieces, b.pieces)) / len(list_distinct(a.pieces || b.pieces)) AS similarity
FROM pieces AS a JOIN pieces AS b USING (zip_code)
WHERE a.business_id < b.business_id AND similarity >= 0.7
