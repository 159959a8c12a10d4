-- uses: cleaned_values
-- The employee fact as of 2025-01-01, with the raw id.
SELECT empid, row_number() OVER (ORDER BY empid) AS surrogate_id,
       * EXCLUDE (empid, age_at_hire, performancescore_raw, dateofhire_raw, dateoftermination_raw),
       date_diff('day', date_of_hire, ifnull(date_of_termination, DATE '2025-01-01'))::INT AS tenure_days,
       round(tenure_days::DOUBLE * 400 / 1461) / 100 AS tenure_years,
       age_at_hire, performancescore_raw, dateofhire_raw, dateoftermination_raw,
       row_number() OVER (ORDER BY empid) AS id
FROM cleaned_values
