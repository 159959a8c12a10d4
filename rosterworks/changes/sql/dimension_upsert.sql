-- uses: numbered_dimensions, cleaned_edits = cleaned_records(roster_updates)
WITH offered AS (
    SELECT unnest(['department', 'manager', 'position', 'race']) AS dimension,
           unnest([department, manager_name, position, racedesc]) AS label, changed_at
    FROM cleaned_edits
    WHERE change_type <> 'delete'
    UNION ALL
    SELECT dimension, label, NULL FROM numbered_dimensions
), members AS (
    SELECT dimension, label, count(changed_at) = count(*) AS is_new, min(changed_at) AS first_at
    FROM offered
    GROUP BY 1, 2
)
SELECT dimension, label,
       (row_number() OVER (PARTITION BY dimension ORDER BY is_new, label NULLS LAST))::INT AS member_id,
       is_new, if(is_new, first_at, NULL) AS first_seen_at
FROM members
