-- uses: cleaned_records
SELECT empid, age_at_hire FROM cleaned_records
