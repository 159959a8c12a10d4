-- uses: employee_history, roster_upsert
SELECT dataset, trim(empid, ' ') AS employee_id, count(*) AS n_rows
FROM (SELECT unnest(['raw', 'fact', 'wide']) AS dataset, empid FROM raw_employees
      UNION ALL SELECT 'log', empid FROM (SELECT DISTINCT update_id, empid FROM roster_updates)
      UNION ALL SELECT 'history', empid FROM employee_history)
SEMI JOIN roster_upsert USING (empid)
GROUP BY ALL
