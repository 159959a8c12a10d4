-- uses: spells
WITH counted AS (
    SELECT year(date_of_hire)::INT AS hire_year, recruitment_source, count(*) AS hires,
           count(*) FILTER (exit_date <= date_of_hire + 180) AS early_exits,
           100 * early_exits / hires AS early_exit_pct
    FROM spells
    WHERE date_of_hire + 180 < DATE '2025-01-01'
    GROUP BY 1, 2
)
SELECT *, early_exit_pct / nullif(100 * sum(early_exits) OVER cohort / sum(hires) OVER cohort, 0)
              AS ratio_to_year
FROM counted
WINDOW cohort AS (PARTITION BY hire_year)
