-- uses: reporting_paths, flag_attrition
SELECT boss AS empid, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS total_reports,
       max(steps)::INT AS levels_below, count(*) FILTER (attrition_flag) AS leavers,
       100 * leavers / total_reports AS attrition_percent
FROM (SELECT unnest(above) AS boss, len(above) + 1 - generate_subscripts(above, 1) AS steps,
             attrition_flag
      FROM reporting_paths JOIN flag_attrition USING (empid))
GROUP BY boss
