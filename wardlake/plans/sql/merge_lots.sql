-- uses: current_lots
SELECT * EXCLUDE (raw) FROM current_lots
