-- uses: check_raw_tables
SELECT table_name, row_count FROM check_raw_tables
