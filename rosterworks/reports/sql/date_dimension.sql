-- uses: employees
WITH days AS (
    SELECT unnest(generate_series(make_date(min(year), 1, 1), make_date(max(year), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT year(unnest([date_of_hire, date_of_termination])) AS year FROM employees)
)
SELECT day AS calendar_date, strftime(day, '%Y%m%d')::INT AS date_key, year(day)::INT AS calendar_year,
       quarter(day)::INT AS calendar_quarter, strftime(day, '%Y-%m') AS month,
       isodow(day)::INT AS iso_weekday, dayofmonth(day + 1) = 1 AS is_month_end
FROM days
