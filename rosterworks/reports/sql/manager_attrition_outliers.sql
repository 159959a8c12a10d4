-- uses: reported
SELECT manager_name, count(*) AS team_size, count(*) FILTER (attrition_flag) AS leavers,
       sum(p) AS expected_leavers,
       (leavers - expected_leavers) / sqrt(nullif(sum(p * (1 - p)), 0)) AS z_score,
       (z_score > 2) IS TRUE AS red_flag
FROM (SELECT *, avg(is_terminated) OVER (PARTITION BY department) AS p FROM reported)
WHERE manager_name NOT IN ('No Manager', 'Unknown')
GROUP BY manager_name
HAVING team_size >= 10
