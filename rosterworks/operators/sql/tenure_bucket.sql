-- uses: employees
SELECT empid, tenure_bucket FROM employees
