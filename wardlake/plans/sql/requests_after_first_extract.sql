-- uses: stage_requests
SELECT * FROM stage_requests
QUALIFY extract_date > min(extract_date) OVER () OR count(extract_date) OVER () = 0
