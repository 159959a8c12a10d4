-- uses: employees
SELECT empid, date_of_birth, date_of_hire, date_of_termination, event_date, event_year, event_month,
       tenure_days, tenure_bucket, is_terminated
FROM employees
