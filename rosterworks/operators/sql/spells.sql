-- uses: employees
-- The valid periods of employment as of 2025-01-01.
SELECT *, if(date_of_termination < DATE '2025-01-01', date_of_termination, NULL) AS exit_date,
       ifnull(exit_date, DATE '2025-01-01') - date_of_hire AS duration
FROM employees
WHERE date_of_hire < DATE '2025-01-01' AND (date_of_termination < date_of_hire) IS NOT TRUE
