-- uses: employees
SELECT breakdown, member, termination_reason, count(*) AS leavers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY breakdown, member) AS share_pct
FROM (SELECT unnest(['all', 'department', 'manager', 'tenure']) AS breakdown,
             unnest(['all', department, manager_name, ifnull(tenure_bucket, 'none')]) AS member,
             termination_reason
      FROM employees
      WHERE attrition_flag)
GROUP BY 1, 2, 3
