-- uses: reported
SELECT empid, position, salary, count(*) OVER job AS peers,
       100 * percent_rank() OVER (job ORDER BY salary) AS pay_percentile,
       salary / nullif(median(salary::DOUBLE) OVER job, 0) AS compa_ratio
FROM reported
WHERE NOT attrition_flag AND position NOT IN ('', 'Unknown')
WINDOW job AS (PARTITION BY position)
