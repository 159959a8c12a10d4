-- Every cell of the raw roster as text.
SELECT record AS empid, column_name, text
FROM (SELECT empid AS record, COLUMNS(*)::VARCHAR FROM raw_employees)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (record))))
