-- uses: cleaned_records
SELECT empid, date_of_birth, date_of_hire, date_of_termination FROM cleaned_records
