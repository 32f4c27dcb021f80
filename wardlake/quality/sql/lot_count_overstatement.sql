-- uses: current_lots, typed_lots
SELECT zip_code, count(*) AS lot_count, count(*) FILTER (is_retired) AS retired_lots,
    coalesce(sum(residential_units), 0)::BIGINT AS homes,
    coalesce(sum(residential_units) FILTER (is_retired), 0)::BIGINT AS retired_homes,
    retired_lots / lot_count AS retired_share
FROM (SELECT *, (extract_date = (SELECT max(extract_date) FROM typed_lots)) IS NOT TRUE AS is_retired FROM current_lots)
WHERE zip_code IS NOT NULL
GROUP BY zip_code
