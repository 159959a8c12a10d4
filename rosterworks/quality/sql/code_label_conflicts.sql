WITH counted AS (
    SELECT code_column, trim(code, ' ') AS code, trim(label, ' ') AS label, count(*) AS n_rows
    FROM (SELECT unnest(['deptid', 'positionid', 'empstatusid', 'managerid']) AS code_column,
                 unnest([deptid::VARCHAR, positionid::VARCHAR, empstatusid::VARCHAR, managerid]) AS code,
                 unnest([department, position, employmentstatus, managername]) AS label
          FROM raw_employees)
    GROUP BY 1, 2, 3
)
SELECT *, first(label) OVER by_use AS usual_label, first(n_rows) OVER by_use AS usual_rows
FROM counted
WHERE code <> '' AND label <> ''
WINDOW by_use AS (PARTITION BY code_column, code ORDER BY n_rows DESC, label)
QUALIFY label <> usual_label
