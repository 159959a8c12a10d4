-- uses: reporting_paths
SELECT empid, ifnull(status, 'loop') AS status,
       ifnull(above[1], reporting_paths.empid) AS top_empid, len(above)::INT AS depth
FROM raw_employees LEFT JOIN reporting_paths USING (empid)
