-- uses: employees
SELECT empid, date_of_birth, date_of_hire, date_of_termination FROM employees
