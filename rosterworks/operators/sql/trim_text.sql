-- uses: cleaned_records
SELECT empid, employee_name, employee_id, racedesc, position FROM cleaned_records
