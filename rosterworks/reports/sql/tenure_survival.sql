-- uses: spells
WITH steps AS (
    SELECT step.department, step.duration::INT AS tenure_days, count(*) AS at_risk,
           count(spells.exit_date) FILTER (spells.duration = step.duration) AS exits
    FROM (SELECT DISTINCT department, duration FROM spells WHERE exit_date IS NOT NULL) AS step
    JOIN spells ON spells.department = step.department AND spells.duration >= step.duration
    GROUP BY 1, 2
)
SELECT *, product(1 - exits / at_risk) OVER (PARTITION BY department ORDER BY tenure_days) AS survival
FROM steps
