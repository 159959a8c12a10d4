-- uses: serial_id, current = cleaned_records(roster_upsert)
-- The fact after all edits, as of 2025-07-01. Records that are new have no id here.
SELECT empid, id, employee_id, gender, salary, position, department, manager_name, date_of_hire,
       date_of_termination, emp_satisfaction, performance_category, attrition_flag,
       (ifnull(date_of_termination, DATE '2025-07-01') - date_of_hire)::INT AS tenure_days
FROM current LEFT JOIN serial_id USING (empid)
