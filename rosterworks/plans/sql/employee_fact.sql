-- uses: numbered_records
SELECT * EXCLUDE (empid) FROM numbered_records
