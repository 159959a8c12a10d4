-- uses: employees, reported
SELECT empid,
       concat_ws(',', if(employee_id <> 'Unknown', NULL, 'employee_id'),
                      if(racedesc <> 'Unknown', NULL, 'racedesc'),
                      if(gender <> 'Unknown', NULL, 'gender'),
                      if(salary IS NOT NULL, NULL, 'salary'),
                      if(date_of_hire IS NOT NULL, NULL, 'date_of_hire'),
                      if(performance_category <> 'Unknown', NULL, 'performance_category'))
           AS missing_columns,
       department, is_terminated, event_date IS NOT NULL AS in_monthly
FROM employees ANTI JOIN reported USING (empid)
