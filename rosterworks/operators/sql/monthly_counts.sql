-- uses: employees
SELECT event_year, event_month, count(DISTINCT employee_id) AS employees_start,
       count(*) FILTER (attrition_flag) AS employees_left
FROM employees
WHERE event_date IS NOT NULL
GROUP BY ALL
