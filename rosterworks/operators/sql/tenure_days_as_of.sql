-- uses: numbered_records
SELECT empid, tenure_days FROM numbered_records
