-- uses: table_load
FROM table_load ORDER BY empid
