-- uses: typed_requests
SELECT raw.unique_key, raw.created_date, raw.closed_date, raw.incident_zip, raw.updated_at, raw.partition_0,
    concat_ws(',',
        if(request_id IS NULL, 'no_key', NULL),
        if(created_at IS NULL, 'bad_created', NULL),
        if(raw.closed_date IS NOT NULL AND closed_at IS NULL, 'bad_closed', NULL),
        if(closed_at < created_at, 'closed_before_created', NULL),
        if(zip_code IS NULL, 'no_zip', NULL)) AS reasons
FROM typed_requests WHERE reasons <> ''
