-- uses: employees
WITH counted AS (
    SELECT department, year(date_of_termination)::INT AS exit_year, termination_reason,
           count(*) AS leavers
    FROM employees
    WHERE date_of_termination IS NOT NULL AND termination_reason NOT IN ('Not Terminated', 'Unknown')
    GROUP BY ALL
), year_before AS (
    SELECT department, exit_year + 1 AS exit_year, termination_reason, leavers AS earlier FROM counted
)
SELECT department, exit_year,
       (row_number() OVER (PARTITION BY department, exit_year
                           ORDER BY leavers DESC, termination_reason))::INT AS reason_rank,
       termination_reason, leavers, ifnull(earlier, 0) AS leavers_year_before
FROM counted LEFT JOIN year_before USING (department, exit_year, termination_reason)
QUALIFY reason_rank <= 3
