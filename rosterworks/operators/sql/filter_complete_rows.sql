-- uses: reported
SELECT empid, employee_id, racedesc, gender, salary, date_of_hire, performance_category FROM reported
