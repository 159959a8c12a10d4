-- uses: spells
SELECT strftime(date_of_hire, '%Y-%m') AS hire_month, horizon_days, count(*) AS eligible,
       count(*) FILTER (exit_date IS NULL OR exit_date > date_of_hire + horizon_days) AS retained,
       100 * retained / eligible AS retention_pct
FROM (SELECT date_of_hire, exit_date, unnest([30, 90, 180, 365]) AS horizon_days FROM spells)
WHERE date_of_hire + horizon_days < DATE '2025-01-01'
GROUP BY 1, 2
