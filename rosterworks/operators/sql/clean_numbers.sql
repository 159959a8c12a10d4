-- uses: cleaned_records
SELECT empid, salary, engagement_value, satisfaction_value FROM cleaned_records
