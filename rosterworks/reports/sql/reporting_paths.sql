-- Each record that has a top, with the path down to it. Walking down never enters a loop.
WITH RECURSIVE links AS (
    SELECT empid, nullif(trim(managerid, ' '), '') AS boss FROM raw_employees
), paths AS (
    SELECT empid, if(boss IS NULL, 'rooted', 'broken') AS status, []::VARCHAR[] AS above
    FROM links
    WHERE boss IS NULL OR boss NOT IN (SELECT empid FROM links)
    UNION ALL
    SELECT links.empid, status, list_append(above, paths.empid)
    FROM links JOIN paths ON links.boss = paths.empid
)
FROM paths
