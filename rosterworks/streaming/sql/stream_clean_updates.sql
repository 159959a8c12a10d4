-- uses: cleaned_edits = cleaned_records(roster_updates)
SELECT DISTINCT update_id, empid, change_type, changed_at,
       sent_at > changed_at + INTERVAL 168 HOURS AS is_late, cleaned.*
FROM (SELECT *, if(change_type = 'delete', NULL,
                   struct_pack(department, manager_name, salary, date_of_termination,
                               performance_category, attrition_flag)) AS cleaned
      FROM cleaned_edits)
