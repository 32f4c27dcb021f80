-- uses: served_records
SELECT dataset, page_id, response_id, count(*) AS record_count FROM served_records GROUP BY ALL
