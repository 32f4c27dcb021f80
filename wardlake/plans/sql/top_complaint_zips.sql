-- uses: complaints_by_zip
SELECT (row_number() OVER (ORDER BY complaint_count DESC, zip_code, borough NULLS FIRST))::INT AS place, *
FROM complaints_by_zip QUALIFY place <= 10
