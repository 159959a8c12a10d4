-- uses: cleaned_records
SELECT department, by_code, by_date, by_status, count(*) AS records,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY department) AS share_pct,
       by_code <> by_date OR by_date <> by_status AS conflicting
FROM cleaned_records
GROUP BY 1, 2, 3, 4
