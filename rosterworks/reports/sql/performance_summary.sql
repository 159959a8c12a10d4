-- uses: reported
SELECT department, position,
       count(*) FILTER (performance_category = 'High') AS high,
       count(*) FILTER (performance_category = 'Medium') AS medium,
       count(*) FILTER (performance_category = 'Low') AS low,
       avg(100 * is_terminated) FILTER (performance_category = 'High') AS high_attrition_pct,
       avg(100 * is_terminated) FILTER (performance_category = 'Low') AS low_attrition_pct,
       avg(engagement_survey) AS avg_engagement, avg(absences) AS avg_absences,
       avg(special_projects_count) AS avg_special_projects
FROM reported
GROUP BY ALL
