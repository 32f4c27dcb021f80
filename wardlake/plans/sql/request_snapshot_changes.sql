-- uses: yearly_requests
WITH steps AS (
    SELECT lag(later_year) OVER (ORDER BY later_year) AS earlier_year, later_year
    FROM (SELECT DISTINCT extract_date AS later_year FROM yearly_requests WHERE extract_date IS NOT NULL)
    QUALIFY earlier_year IS NOT NULL
), compared AS (
    SELECT request_id, later_year,
        CASE WHEN a.extract_date IS NULL THEN 'added' WHEN b.extract_date IS NULL THEN 'dropped' ELSE 'changed' END
            AS change,
        concat_ws(',',
            if(a.closed_at IS DISTINCT FROM b.closed_at, 'closed_at', NULL),
            if(a.complaint_type IS DISTINCT FROM b.complaint_type, 'complaint_type', NULL),
            if(a.request_status IS DISTINCT FROM b.request_status, 'request_status', NULL),
            if(a.zip_code IS DISTINCT FROM b.zip_code, 'zip_code', NULL)) AS differences
    FROM (SELECT * FROM yearly_requests JOIN steps ON extract_date = earlier_year) AS a
    FULL JOIN (SELECT * FROM yearly_requests JOIN steps ON extract_date = later_year) AS b
        USING (request_id, later_year)
)
SELECT request_id, later_year AS extract_date, change, if(change = 'changed', differences, NULL) AS changed_columns
FROM compared WHERE change <> 'changed' OR differences <> ''
