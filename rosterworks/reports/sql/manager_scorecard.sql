-- uses: reported
SELECT nullif(manager_name, 'Unknown') AS manager_name, count(DISTINCT employee_id) AS employees,
       count(*) FILTER (attrition_flag) AS leavers, 100 * leavers / employees AS attrition_percent,
       avg(salary) AS avg_salary, avg(emp_satisfaction) AS avg_satisfaction
FROM reported
GROUP BY 1
