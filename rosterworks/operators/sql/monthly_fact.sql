-- uses: monthly_attrition
SELECT event_month AS month, * EXCLUDE (event_year, event_month) FROM monthly_attrition
