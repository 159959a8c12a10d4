-- uses: employees
WITH counted AS (
    SELECT department, event_month, count(DISTINCT employee_id) AS employees_start,
           count(*) FILTER (attrition_flag) AS employees_left,
           100 * employees_left / employees_start AS attrition_percent
    FROM employees
    WHERE event_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, avg(attrition_percent) OVER three_rows AS attrition_rolling3m_pct,
       100 * sum(employees_left) OVER three_months / sum(employees_start) OVER three_months
           AS attrition_calendar3m_pct
FROM counted
WINDOW three_rows AS (PARTITION BY department ORDER BY event_month ROWS 2 PRECEDING),
       three_months AS (PARTITION BY department ORDER BY (event_month || '-01')::DATE
                        RANGE INTERVAL 2 MONTHS PRECEDING)
