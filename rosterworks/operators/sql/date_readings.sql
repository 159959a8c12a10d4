-- Every distinct date text, with the date that each order of its three numbers gives.
WITH texts AS (
    SELECT DISTINCT unnest([dob, dateofhire, dateoftermination, lastperformancereview_date]) AS text
    FROM raw_employees
), runs AS (
    SELECT text, regexp_extract(text, '^ *(\d+)[-/. ](\d+)[-/. ](\d+)', ['a', 'b', 'c']) AS run
    FROM texts
), numbers AS (
    SELECT text, try_cast(run.a AS INT) AS a, try_cast(run.b AS INT) AS b, try_cast(run.c AS INT) AS c
    FROM runs
    WHERE greatest(length(run.a), length(run.b), length(run.c)) <= 4
)
SELECT text,
       try(make_date(nullif(c, 0), a, b)) AS month_first,
       try(make_date(nullif(a, 0), b, c)) AS year_first,
       try(make_date(nullif(c, 0), b, a)) AS day_first,
       coalesce(month_first, year_first, day_first) AS day
FROM numbers
