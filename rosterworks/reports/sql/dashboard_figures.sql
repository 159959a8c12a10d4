-- uses: kpi_overview, attrition_trend, workforce_mix, manager_scorecard, manager_drill_through
SELECT 'kpi_overview' AS report, NULL::TEXT AS attribute, NULL::TEXT AS label, measure, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM kpi_overview)
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'attrition_trend', 'month', event_month, measure, value
FROM attrition_trend UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE event_month)))
UNION ALL
SELECT 'workforce_mix', attribute, label, measure, value
FROM workforce_mix UNPIVOT INCLUDE NULLS (value FOR measure IN (employees, share_pct))
UNION ALL
SELECT report, 'manager', manager_name, measure, value
FROM (SELECT 'manager_scorecard' AS report, * FROM manager_scorecard
      UNION ALL SELECT 'manager_drill_through', * FROM manager_drill_through)
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (report, manager_name))))
