-- uses: raw_cells, new_cells = raw_cells(roster_upsert)
SELECT empid, column_name, 'changed' AS change, was.text AS old_value, now.text AS new_value
FROM raw_cells AS was JOIN new_cells AS now USING (empid, column_name)
WHERE was.text IS DISTINCT FROM now.text
UNION ALL
SELECT empid, '*', 'added', NULL, NULL FROM roster_upsert ANTI JOIN raw_employees USING (empid)
UNION ALL
SELECT empid, '*', 'removed', NULL, NULL FROM raw_employees ANTI JOIN roster_upsert USING (empid)
