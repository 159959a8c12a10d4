-- uses: monthly_attrition
SELECT event_month, attrition_rolling3m_pct AS rolling_pct FROM monthly_attrition
