-- Every delivered record with its unquoted fields and its fault, if it has one.
WITH split AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){36}') AS has_shape,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), nullif(field, ''))
           ) AS fields
    FROM roster_lines
    WHERE line_no <> 1
), classified AS (
    SELECT *,
           CASE
               WHEN NOT has_shape THEN 'bad_shape'
               WHEN len(list_filter(
                   list_select(fields, [3, 4, 5, 6, 7, 8, 9, 11, 12, 33, 35, 36]),
                   lambda field: field IS NOT NULL AND NOT (
                       regexp_full_match(field, ' *[-+]?\d+ *') AND try_cast(field AS INT) IS NOT NULL)
               )) > 0 THEN 'bad_integer'
               WHEN fields[2] IS NULL THEN 'missing_key'
           END AS own_fault
    FROM split
)
SELECT line_id, file_name, line_no, line_text, fields,
       coalesce(own_fault,
                if(count(*) OVER (PARTITION BY own_fault, fields[2]) > 1, 'repeated_key', NULL)) AS fault
FROM classified
