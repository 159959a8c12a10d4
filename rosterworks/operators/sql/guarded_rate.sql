-- uses: monthly_counts
SELECT *, employees_left / employees_start AS attrition_rate, 100 * attrition_rate AS attrition_percent
FROM monthly_counts
