-- uses: roster_timeline
WITH views AS (
    SELECT DISTINCT strftime(changed_at, '%Y-%m') AS month,
           date_trunc('month', changed_at) + INTERVAL 1 MONTH AS cut_off,
           unnest([true, false]) AS is_actual
    FROM roster_updates
), rosters AS (
    SELECT month, is_actual, department, change_type, attrition_flag
    FROM views JOIN roster_timeline ON changed_at < cut_off AND (is_actual OR sent_at < cut_off)
    QUALIFY row_number() OVER (PARTITION BY month, is_actual, empid
                               ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT month, department, count(*) FILTER (is_actual) AS actual_headcount,
       count(*) FILTER (NOT is_actual) AS known_headcount
FROM rosters
WHERE change_type <> 'delete' AND NOT attrition_flag
GROUP BY 1, 2
