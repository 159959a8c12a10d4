-- uses: numbered_records
SELECT empid, tenure_years FROM numbered_records
