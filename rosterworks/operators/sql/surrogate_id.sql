SELECT empid, row_number() OVER (ORDER BY empid) AS surrogate_id FROM raw_employees
