-- uses: spells, calendar_months, tenure_buckets
SELECT empid, month, department, (month_end - date_of_hire)::INT AS tenure_days, bucket AS tenure_bucket
FROM spells
JOIN calendar_months ON date_of_hire <= month_end AND month_end < ifnull(exit_date, DATE '2025-01-01')
LEFT JOIN tenure_buckets ON month_end - date_of_hire BETWEEN first_day AND last_day
