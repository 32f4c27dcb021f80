-- Every response with its `records`, which are null unless the response is good.
SELECT * EXCLUDE (parsed),
    CASE WHEN len(list_filter(parsed, lambda item: coalesce(json_type(item), '') <> 'OBJECT')) = 0 THEN parsed END
        AS records
FROM (
    SELECT * EXCLUDE (document),
        CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS parsed
    FROM (
        SELECT * EXCLUDE (body), CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document
        FROM api_pages
    )
)
