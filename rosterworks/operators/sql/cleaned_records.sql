-- uses: date_readings, number_readings
-- Every raw record with its cleaned values beside, or in place of, the raw ones.
SELECT raw.* EXCLUDE (employee_name, racedesc, position, department, salary, absences),
       trim(raw.empid, ' ') AS employee_id,
       trim(raw.employee_name, ' ') AS employee_name,
       trim(raw.racedesc, ' ') AS racedesc,
       trim(raw.position, ' ') AS position,
       if(trim(raw.department, ' ') > '', trim(raw.department, ' '), 'Unknown') AS department,
       if(trim(managername, ' ') > '', trim(managername, ' '), 'No Manager') AS manager_name,
       if(trim(termreason, ' ') > '', trim(termreason, ' '), 'Not Terminated') AS termination_reason,
       if(trim(recruitmentsource, ' ') > '', trim(recruitmentsource, ' '), 'Unknown') AS recruitment_source,
       born.day AS date_of_birth,
       hired.day AS date_of_hire,
       ended.day AS date_of_termination,
       floor(date_diff('day', born.day, hired.day) * 4 / 1461)::INT AS age_at_hire,
       pay.amount AS salary,
       engagement.amount AS engagement_value,
       satisfaction.amount AS satisfaction_value,
       list_sort([0, ifnull(engagement.amount, 5), 5])[2] AS engagement_survey,
       list_sort([0, ifnull(satisfaction.amount, 5), 5])[2] AS emp_satisfaction,
       ifnull(specialprojectscount, 0) AS special_projects_count,
       ifnull(dayslatelast30, 0) AS days_late_last_30,
       ifnull(raw.absences, 0) AS absences,
       coalesce(MAP {'f': 'Female', 'm': 'Male'}[lower(ltrim(sex, ' ')[1])],
                MAP {0: 'Female', 1: 'Male'}[genderid], 'Unknown') AS gender,
       coalesce(if(regexp_matches(lower(performancescore), 'exceed|excel'), 'High', NULL),
                if(regexp_matches(lower(performancescore), 'fully|meet|satisf'), 'Medium', NULL),
                if(regexp_matches(lower(performancescore), 'need|improv|poor'), 'Low', NULL),
                'Unknown') AS performance_category,
       (termd = 1) IS TRUE AS by_code,
       ended.day IS NOT NULL AS by_date,
       contains(lower(employmentstatus), 'termin') IS TRUE AS by_status,
       by_code OR by_date OR by_status AS attrition_flag,
       COLUMNS('^(performancescore|dateofhire|dateoftermination)$') AS "\1_raw"
FROM raw_employees AS raw
LEFT JOIN date_readings AS born ON born.text = raw.dob
LEFT JOIN date_readings AS hired ON hired.text = raw.dateofhire
LEFT JOIN date_readings AS ended ON ended.text = raw.dateoftermination
LEFT JOIN number_readings AS pay ON pay.text = raw.salary
LEFT JOIN number_readings AS engagement ON engagement.text = raw.engagementsurvey
LEFT JOIN number_readings AS satisfaction ON satisfaction.text = raw.empsatisfaction
