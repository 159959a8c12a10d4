SELECT count(*) AS records FROM raw_employees
