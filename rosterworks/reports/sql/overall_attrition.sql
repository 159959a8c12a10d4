-- uses: monthly_counts
SELECT ifnull(100 * sum(employees_left) / sum(employees_start), 0) AS attrition_percent
FROM monthly_counts
