-- uses: reported, overall_attrition
SELECT count(DISTINCT employee_id) AS total_employees, (FROM overall_attrition) AS attrition_percent,
       avg(salary) AS avg_salary, avg(tenure_years) AS avg_tenure_years,
       avg(emp_satisfaction) AS avg_satisfaction
FROM reported
