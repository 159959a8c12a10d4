-- uses: checked_lines
SELECT * EXCLUDE (fields) FROM checked_lines WHERE fault IS NOT NULL
