-- uses: located_requests
WITH RECURSIVE dense AS (
    SELECT * FROM (
        SELECT floor(round(latitude * 1000000) / 1000)::BIGINT AS y,
            floor(round(longitude * 1000000) / 1000)::BIGINT AS x,
            count(*) AS requests
        FROM located_requests GROUP BY ALL
    )
    QUALIFY requests * count(*) OVER () >= 2 * sum(requests) OVER ()
), reach (y, x, requests, other_y, other_x) AS (
    SELECT y, x, requests, y, x FROM dense
    UNION
    SELECT reach.y, reach.x, reach.requests, dense.y, dense.x FROM reach JOIN dense
        ON dense.y BETWEEN other_y - 1 AND other_y + 1 AND dense.x BETWEEN other_x - 1 AND other_x + 1
)
SELECT anchor[1] AS anchor_row, anchor[2] AS anchor_col, count(*) AS cell_count,
    sum(requests)::BIGINT AS complaint_count, max(requests) AS peak_count
FROM (SELECT requests, min([other_y, other_x]) AS anchor FROM reach GROUP BY y, x, requests) GROUP BY anchor
