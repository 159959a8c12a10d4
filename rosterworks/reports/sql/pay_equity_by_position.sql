-- uses: reported
SELECT position, attribute, label, count(*) AS employees, median(salary::DOUBLE) AS median_salary,
       position_median, median_salary / nullif(position_median, 0) AS pay_ratio
FROM (SELECT position, salary, median(salary::DOUBLE) OVER (PARTITION BY position) AS position_median,
             unnest(['gender', 'race']) AS attribute, unnest([gender, racedesc]) AS label
      FROM reported
      WHERE position NOT IN ('', 'Unknown'))
GROUP BY position, attribute, label, position_median
