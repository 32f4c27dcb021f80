-- uses: typed_requests
-- The winning version of each request within each extract. Nulls sort last.
SELECT * FROM typed_requests
WHERE request_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY request_id, extract_date
    ORDER BY raw.updated_at DESC, raw.created_date DESC, raw.closed_date DESC, raw.agency DESC,
        raw.agency_name DESC, raw.complaint_type DESC, raw.descriptor DESC, raw.incident_zip DESC,
        raw.borough DESC, raw.status DESC, raw.latitude DESC, raw.longitude DESC,
        raw.bbl DESC, raw.incident_address DESC, raw.resolution_description DESC
) = 1
