-- uses: guarded_rate
SELECT *, avg(attrition_percent) OVER (ORDER BY event_month ROWS 2 PRECEDING) AS attrition_rolling3m_pct
FROM guarded_rate
