-- uses: reported
SELECT scope, position, count(*) AS employees, count(*) FILTER (is_terminated = 1) AS leavers,
       avg(salary) FILTER (is_terminated = 1) AS avg_salary_leavers,
       avg(salary) FILTER (is_terminated = 0) AS avg_salary_stayers,
       if(count(DISTINCT salary) > 1 AND count(DISTINCT is_terminated) > 1,
          corr(salary, is_terminated), NULL) AS correlation
FROM (SELECT unnest(['all', 'position']) AS scope, unnest([NULL, position]) AS position, salary,
             is_terminated
      FROM reported)
GROUP BY 1, 2
