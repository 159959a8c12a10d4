-- uses: monthly_attrition, restated = monthly_attrition(roster_upsert)
SELECT event_month,
       ifnull(was.employees_start, 0) AS old_start, ifnull(was.employees_left, 0) AS old_left,
       ifnull(now.employees_start, 0) AS new_start, ifnull(now.employees_left, 0) AS new_left,
       was.attrition_rolling3m_pct AS old_rolling_pct, now.attrition_rolling3m_pct AS new_rolling_pct
FROM monthly_attrition AS was FULL JOIN restated AS now USING (event_month)
WHERE (old_start, old_left) <> (new_start, new_left)
