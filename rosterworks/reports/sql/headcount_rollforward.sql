-- uses: spells, calendar_months
WITH counted AS (
    SELECT month,
           count(date_of_hire) FILTER (date_of_hire < month_start) AS opening,
           count(date_of_hire) FILTER (date_of_hire >= month_start) AS hires,
           count(date_of_hire) FILTER (exit_date <= month_end) AS exits,
           opening + hires - exits AS closing
    FROM calendar_months
    LEFT JOIN spells ON date_of_hire <= month_end AND ifnull(exit_date, DATE '2025-01-01') >= month_start
    GROUP BY month
)
SELECT *, ifnull(200 * exits / nullif(opening + closing, 0), 0) AS turnover_pct,
       ifnull(200 * sum(exits) OVER twelve / nullif(avg(opening + closing) OVER twelve, 0), 0)
           AS turnover_12m_pct
FROM counted
WINDOW twelve AS (ORDER BY month ROWS 11 PRECEDING)
