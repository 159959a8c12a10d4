-- uses: reported
SELECT decile, min(salary) AS min_salary, max(salary) AS max_salary, count(*) AS employees,
       count(*) FILTER (attrition_flag) AS leavers, 100 * leavers / employees AS attrition_percent
FROM (SELECT *, (1 + 10 * (rank() OVER (ORDER BY salary) - 1) // count(*) OVER ())::INT AS decile
      FROM reported)
GROUP BY decile
