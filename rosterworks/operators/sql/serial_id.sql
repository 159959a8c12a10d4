SELECT empid, row_number() OVER (ORDER BY empid) AS id FROM raw_employees
