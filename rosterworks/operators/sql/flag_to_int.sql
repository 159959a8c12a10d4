-- uses: employees
SELECT empid, is_terminated FROM employees
