-- uses: cleaned_records
SELECT empid, gender FROM cleaned_records
