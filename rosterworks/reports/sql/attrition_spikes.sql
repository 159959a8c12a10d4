-- uses: spells
WITH counted AS (
    SELECT department, date_trunc('month', exit_date) AS month, count(*) AS exits
    FROM spells WHERE exit_date IS NOT NULL GROUP BY ALL
), looking_back AS (
    SELECT *, month - to_months(unnest(range(1, 13))::INT) AS earlier FROM counted
)
SELECT now.department, strftime(now.month, '%Y-%m') AS month, now.exits,
       avg(ifnull(past.exits, 0)) AS baseline_mean, stddev_pop(ifnull(past.exits, 0)) AS baseline_sd
FROM looking_back AS now
LEFT JOIN counted AS past ON past.department = now.department AND past.month = now.earlier
GROUP BY now.department, now.month, now.exits
HAVING now.exits >= 5 AND now.exits > baseline_mean + 3 * baseline_sd + 1e-9
