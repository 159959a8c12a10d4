-- uses: wide_table, reported
SELECT if(COLUMNS(*)::VARCHAR = 'Unknown', NULL, COLUMNS(*)) AS "\0"
FROM (SELECT * EXCLUDE (department, position, department_name, position_title, manager_name, race_name)
      FROM wide_table SEMI JOIN reported USING (id))
