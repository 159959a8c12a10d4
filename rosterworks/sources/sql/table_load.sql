SELECT employee_name, * EXCLUDE (employee_name) FROM raw_employees
