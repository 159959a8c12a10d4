-- uses: cleaned_records
SELECT empid, engagement_survey, emp_satisfaction FROM cleaned_records
