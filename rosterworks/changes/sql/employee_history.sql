-- uses: roster_timeline
WITH states AS (
    SELECT empid, changed_at,
           if(change_type = 'delete', NULL,
              struct_pack(department, position, manager_name, salary, attrition_flag)) AS tracked
    FROM roster_timeline
    QUALIFY row_number() OVER (PARTITION BY empid, changed_at ORDER BY update_id DESC) = 1
), turns AS (
    FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY empid ORDER BY changed_at)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY empid ORDER BY changed_at) AS valid_to FROM turns
)
SELECT empid, (row_number() OVER (PARTITION BY empid ORDER BY changed_at))::INT AS version_no,
       if(isfinite(changed_at), changed_at, NULL) AS valid_from, valid_to, tracked.*
FROM periods
WHERE tracked IS NOT NULL
