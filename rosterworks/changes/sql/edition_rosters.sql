-- uses: edition_edits
FROM edition_edits
QUALIFY row_number() OVER (
    PARTITION BY edition, empid ORDER BY changed_at DESC NULLS LAST, update_id DESC
) = 1 AND change_type IS DISTINCT FROM 'delete'
