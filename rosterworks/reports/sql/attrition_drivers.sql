-- uses: cleaned_records
WITH levels AS (
    SELECT factor, level, count(*) AS size, count(*) FILTER (attrition_flag) AS leavers
    FROM (SELECT attrition_flag,
                 COLUMNS(['department', 'position', 'manager_name', 'recruitment_source',
                          'performance_category', 'gender', 'racedesc', 'emp_satisfaction',
                          'special_projects_count', 'days_late_last_30'])::VARCHAR
          FROM cleaned_records)
    UNPIVOT INCLUDE NULLS (level FOR factor IN (COLUMNS(* EXCLUDE (attrition_flag))))
    GROUP BY ALL
), cells AS (
    SELECT factor, unnest([leavers, size - leavers]) AS observed,
           unnest([size * rate, size * (1 - rate)]) AS expected
    FROM (SELECT *, (SELECT avg(attrition_flag::INT) FROM cleaned_records) AS rate FROM levels)
)
SELECT factor, count(*) // 2 AS levels,
       if(count(*) > 2 AND min(expected) > 0, sum((observed - expected) ^ 2 / nullif(expected, 0)), NULL)
           AS chi_square,
       sqrt(chi_square / sum(observed)) AS cramers_v
FROM cells
GROUP BY factor
