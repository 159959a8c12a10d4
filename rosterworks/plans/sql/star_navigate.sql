-- uses: reported
SELECT id, employee_id, nullif(department, 'Unknown') AS department_name,
       nullif(position, 'Unknown') AS position_title, nullif(manager_name, 'Unknown') AS manager_name,
       racedesc AS race_name, salary, is_terminated
FROM reported
