-- uses: employees
SELECT empid, tenure_days FROM employees
