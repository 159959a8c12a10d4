-- uses: current = cleaned_records(roster_upsert)
SELECT empid, last_update_id, department, position, manager_name, salary, date_of_termination,
       attrition_flag
FROM current
