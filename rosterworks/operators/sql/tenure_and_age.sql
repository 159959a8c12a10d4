-- uses: numbered_records
SELECT empid, tenure_days, tenure_years, age_at_hire FROM numbered_records
