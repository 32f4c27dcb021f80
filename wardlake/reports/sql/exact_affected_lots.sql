-- uses: typed_requests
WITH sightings AS (
    SELECT borough, extract_date, raw.bbl AS bbl FROM typed_requests
    WHERE raw.bbl IS NOT NULL AND extract_date IS NOT NULL
)
SELECT borough, extract_date, count(*) AS row_count, count(DISTINCT bbl) AS lots, (
    SELECT count(DISTINCT bbl) FROM sightings AS past
    WHERE past.borough IS NOT DISTINCT FROM this.borough AND past.extract_date <= this.extract_date
) AS lots_to_date
FROM sightings AS this GROUP BY borough, extract_date
