-- uses: monthly_attrition
SELECT event_month, attrition_percent, attrition_rolling3m_pct FROM monthly_attrition ORDER BY 1
