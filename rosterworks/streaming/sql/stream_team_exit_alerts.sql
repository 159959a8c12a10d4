-- uses: flag_attrition, cleaned_edits = cleaned_records(roster_updates)
SELECT manager_name, window_start, count(DISTINCT empid) AS exits
FROM (SELECT manager_name, empid, date_of_termination - unnest(range(28))::INT AS window_start
      FROM cleaned_edits
      WHERE change_type <> 'delete'
        AND date_of_termination BETWEEN '1677-09-22' AND '2262-04-11'
        AND manager_name NOT IN ('No Manager', 'Unknown')
        AND empid NOT IN (SELECT empid FROM flag_attrition WHERE attrition_flag))
WHERE isodow(window_start) = 1
GROUP BY 1, 2
HAVING exits >= 3
