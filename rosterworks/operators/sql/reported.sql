-- uses: employees
-- The employees that dashboards show.
FROM employees
WHERE 'Unknown' NOT IN (employee_id, racedesc, gender, performance_category)
  AND salary IS NOT NULL AND date_of_hire IS NOT NULL
