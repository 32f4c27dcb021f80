-- uses: complaints_per_business
SELECT *, (200 * nullif(complaint_count, 0) + active_license_count) // nullif(2 * active_license_count, 0) / 100
    AS two_place_ratio
FROM complaints_per_business
