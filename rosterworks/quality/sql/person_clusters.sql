-- uses: cleaned_records
WITH RECURSIVE fields AS (
    SELECT empid, unnest([1, 2, 3, 4]) AS field,
           unnest([translate(employee_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz'),
                   date_of_birth::VARCHAR, date_of_hire::VARCHAR, trim(zip, ' ')]) AS value
    FROM cleaned_records
), links AS (
    SELECT a.empid AS one, b.empid AS other
    FROM fields AS a JOIN fields AS b USING (field, value)
    WHERE value <> ''
    GROUP BY ALL
    HAVING count(*) >= 3
    UNION
    SELECT a.empid, b.empid FROM cleaned_records AS a JOIN cleaned_records AS b USING (employee_id)
), reached AS (
    SELECT one AS empid, other FROM links
    UNION
    SELECT empid, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT empid, min(other) AS person_id, count(*) AS records FROM reached GROUP BY empid
