-- uses: extract_licenses
SELECT * EXCLUDE (partition_0) FROM extract_licenses
