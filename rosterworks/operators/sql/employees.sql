-- uses: numbered_records, tenure_buckets
-- The fact with its event features; the tenure up to the as-of date is kept as service_days.
WITH in_calendar AS (
    SELECT * REPLACE (
        if(date_of_birth BETWEEN '1677-09-22' AND '2262-04-11', date_of_birth, NULL) AS date_of_birth,
        if(date_of_hire BETWEEN '1677-09-22' AND '2262-04-11', date_of_hire, NULL) AS date_of_hire,
        if(date_of_termination BETWEEN '1677-09-22' AND '2262-04-11', date_of_termination, NULL)
            AS date_of_termination
    )
    FROM numbered_records
), dated AS (
    SELECT * REPLACE ((ifnull(date_of_termination, date_of_hire) - date_of_hire)::INT AS tenure_days),
           tenure_days AS service_days, ifnull(date_of_termination, date_of_hire) AS event_date
    FROM in_calendar
)
SELECT dated.*, year(event_date)::INT AS event_year, strftime(event_date, '%Y-%m') AS event_month,
       bucket AS tenure_bucket, attrition_flag::INT AS is_terminated
FROM dated LEFT JOIN tenure_buckets ON tenure_days BETWEEN first_day AND last_day
