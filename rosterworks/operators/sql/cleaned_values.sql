-- uses: cleaned_records
-- The columns of the fact that need neither numbering nor an as-of date.
SELECT empid, employee_name, employee_id, racedesc, gender, salary, position, department,
       manager_name, date_of_birth, date_of_hire, date_of_termination, termination_reason,
       recruitment_source, engagement_survey, emp_satisfaction, special_projects_count,
       days_late_last_30, absences, performance_category, attrition_flag, age_at_hire,
       performancescore_raw, dateofhire_raw, dateoftermination_raw
FROM cleaned_records
