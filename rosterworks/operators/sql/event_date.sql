-- uses: employees
SELECT empid, event_date FROM employees
