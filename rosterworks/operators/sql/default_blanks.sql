-- uses: cleaned_records
SELECT empid, department, manager_name, termination_reason, recruitment_source FROM cleaned_records
