-- uses: reported
SELECT department, racedesc, gender, performance_category, count(DISTINCT employee_id) AS employees,
       count(*) FILTER (attrition_flag) AS leavers, 100 * leavers / employees AS attrition_percent,
       avg(salary) AS avg_salary, avg(emp_satisfaction) AS avg_satisfaction
FROM reported
GROUP BY CUBE (department, racedesc, gender, performance_category)
HAVING count(*) > 0
