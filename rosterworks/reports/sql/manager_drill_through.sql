-- uses: manager_scorecard
SELECT manager_name, ifnull(employees, 0) AS employees, ifnull(leavers, 0) AS leavers,
       ifnull(attrition_percent, 0) AS attrition_percent, avg_salary, avg_satisfaction
FROM (SELECT 'Ysmerel Quorvandt' AS manager_name) LEFT JOIN manager_scorecard USING (manager_name)
