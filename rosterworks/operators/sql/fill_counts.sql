-- uses: cleaned_records
SELECT empid, special_projects_count, days_late_last_30, absences FROM cleaned_records
