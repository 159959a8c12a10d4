-- uses: spells
SELECT leaver.empid, manager_name, leaver.exit_date,
       count(*) FILTER (leaver.exit_date - mate.exit_date BETWEEN 1 AND 90) AS prior_exits_90d,
       count(*) FILTER (mate.date_of_hire <= leaver.exit_date
                        AND (mate.exit_date < leaver.exit_date) IS NOT TRUE) AS team_size
FROM spells AS leaver JOIN spells AS mate USING (manager_name)
WHERE leaver.exit_date IS NOT NULL AND manager_name NOT IN ('No Manager', 'Unknown')
GROUP BY 1, 2, 3
