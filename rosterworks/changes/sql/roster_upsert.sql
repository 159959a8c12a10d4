WITH winners AS (
    FROM roster_updates
    QUALIFY row_number() OVER (PARTITION BY empid ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_update_id FROM raw_employees ANTI JOIN winners USING (empid)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, change_type, changed_at, sent_at), update_id AS last_update_id
FROM winners
WHERE change_type <> 'delete'
