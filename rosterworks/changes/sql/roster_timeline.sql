-- uses: cleaned_records, cleaned_edits = cleaned_records(roster_updates)
-- The cleaned edits, and the roster's own records as edits from the beginning of time.
SELECT *, '-infinity'::TIMESTAMP AS changed_at, changed_at AS sent_at, 'upsert' AS change_type
FROM cleaned_records
UNION ALL BY NAME
FROM cleaned_edits
