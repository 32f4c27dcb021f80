WITH RECURSIVE clues AS (
    SELECT DISTINCT business_unique_id AS business_id, regexp_replace(contact_phone, '[^0-9]', '', 'g') AS phone,
        nullif(left(regexp_replace(address_zip, '[^0-9]', '', 'g'), 5), '') AS zip_code,
        nullif(trim(regexp_replace(upper(business_name), '[\s\x0B]+', ' ', 'g'), ' '), '') AS name
    FROM raw_licenses WHERE business_unique_id IS NOT NULL
), links AS (
    SELECT a.business_id AS source, b.business_id AS target FROM clues AS a JOIN clues AS b USING (phone)
    WHERE length(phone) = 10
    UNION
    SELECT a.business_id, b.business_id FROM clues AS a JOIN clues AS b USING (zip_code, name)
), reach (business_id, other) AS (
    SELECT business_id, business_id FROM clues
    UNION
    SELECT business_id, target FROM reach JOIN links ON source = other
)
SELECT business_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reach GROUP BY business_id
