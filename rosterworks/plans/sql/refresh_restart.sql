-- uses: monthly_fact
FROM monthly_fact
