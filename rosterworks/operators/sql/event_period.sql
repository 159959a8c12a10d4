-- uses: employees
SELECT empid, event_year, event_month FROM employees
