-- uses: employee_history
SELECT was.department AS from_department, now.department AS to_department, count(*) AS transfers,
       count(DISTINCT now.empid) AS employees, avg(now.salary - was.salary) AS avg_salary_change
FROM employee_history AS was
JOIN employee_history AS now ON now.empid = was.empid AND now.version_no = was.version_no + 1
WHERE now.valid_from = was.valid_to AND now.department <> was.department
GROUP BY 1, 2
