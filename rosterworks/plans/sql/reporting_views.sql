-- uses: reported
SELECT nullif(department, 'Unknown') AS department_name, count(*) AS records,
       count(*) FILTER (NOT attrition_flag) AS active_records,
       sum(if(attrition_flag, 0, salary)) AS active_payroll,
       count(DISTINCT manager_name) AS managers, avg(engagement_survey) AS avg_engagement
FROM reported
GROUP BY department
