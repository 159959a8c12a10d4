-- uses: cleaned_records
WITH dates AS (
    SELECT empid, unnest([date_of_birth, date_of_hire, date_of_termination]) AS day
    FROM cleaned_records
)
SELECT empid, 'exit_before_hire' AS rule FROM cleaned_records WHERE date_of_termination < date_of_hire
UNION
SELECT empid, 'future_date' FROM dates WHERE day > DATE '2025-01-01'
UNION
SELECT empid, 'date_out_of_range' FROM dates WHERE day NOT BETWEEN '1677-09-22' AND '2262-04-11'
UNION
SELECT empid, 'age_at_hire' FROM cleaned_records WHERE age_at_hire NOT BETWEEN 14 AND 100
UNION
SELECT empid, 'salary' FROM cleaned_records WHERE salary NOT BETWEEN 10000 AND 1000000
UNION
SELECT empid, 'score' FROM cleaned_records
WHERE engagement_value NOT BETWEEN 0 AND 5 OR satisfaction_value NOT BETWEEN 0 AND 5
UNION
SELECT empid, 'count' FROM cleaned_records
WHERE special_projects_count < 0 OR absences < 0 OR days_late_last_30 NOT BETWEEN 0 AND 30
