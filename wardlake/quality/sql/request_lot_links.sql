-- uses: current_requests, current_lots
SELECT request.zip_code, count(*) AS request_count, count(*) - count(request.raw.bbl) AS no_lot,
    count(request.raw.bbl) - count(lot.bbl) AS unknown_lot, count(lot.bbl) AS linked,
    count(*) FILTER (request.zip_code <> lot.zip_code) AS zip_conflicts
FROM current_requests AS request LEFT JOIN current_lots AS lot ON request.raw.bbl = lot.bbl
GROUP BY ALL
