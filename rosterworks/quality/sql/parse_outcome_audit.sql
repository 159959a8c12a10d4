-- uses: raw_cells, date_readings, number_readings
WITH classified AS (
    SELECT column_name, text,
           CASE WHEN month_first <> day_first THEN 'ambiguous'
                WHEN month_first IS NOT NULL THEN 'month_first'
                WHEN year_first IS NOT NULL THEN 'year_first'
                WHEN day_first IS NOT NULL THEN 'day_first' END AS reading
    FROM raw_cells LEFT JOIN date_readings USING (text)
    WHERE column_name IN ('dob', 'dateofhire', 'dateoftermination', 'lastperformancereview_date')
    UNION ALL
    SELECT column_name, text, if(amount IS NULL, NULL, if(kept = trim(text, ' '), 'plain', 'stripped'))
    FROM raw_cells LEFT JOIN number_readings USING (text)
    WHERE column_name IN ('salary', 'engagementsurvey', 'empsatisfaction')
)
SELECT column_name, if(trim(text, ' ') > '', ifnull(reading, 'unreadable'), 'missing') AS outcome,
       count(*) AS n_rows, min(text) AS example
FROM classified
GROUP BY 1, 2
