-- uses: current_requests
WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY raw.bbl, year(created_at)) AS basket, complaint_type AS item
    FROM current_requests WHERE raw.bbl IS NOT NULL AND complaint_type IS NOT NULL AND created_at IS NOT NULL
), singles AS (
    SELECT item, list(basket) AS holders, (SELECT max(basket) FROM items) AS total FROM items GROUP BY item
), frequent (members, baskets, chance, total) AS (
    SELECT [item], holders, len(holders) / total, total FROM singles
    UNION ALL
    SELECT list_append(members, item), list_intersect(baskets, holders) AS shared,
        chance * len(holders) / singles.total, singles.total
    FROM frequent JOIN singles ON item > members[-1]
    WHERE len(shared) >= 5 AND len(shared) * 500 >= singles.total
)
SELECT array_to_string(members, '|') AS itemset, len(members)::INT AS set_size, len(baskets) AS basket_count,
    len(baskets) / total AS support, support / chance AS lift
FROM frequent WHERE len(members) > 1
