-- uses: lots_with_complaints
SELECT raw.zonedist1 AS zoning, land_use_code, if(year_built > 0, year_built // 10 * 10, NULL) AS decade_built,
    count(*) AS lot_count, count(*) FILTER (complaints > 0) AS lots_with_complaints,
    coalesce(sum(residential_units), 0)::BIGINT AS homes, sum(complaints)::BIGINT AS complaint_count,
    complaint_count / lot_count AS complaints_per_lot
FROM lots_with_complaints GROUP BY 1, 2, 3
