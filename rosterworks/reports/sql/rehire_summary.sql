-- uses: spells, person_clusters
WITH hires AS (
    SELECT person_id, date_of_hire, max(exit_date) AS exit_date
    FROM spells JOIN person_clusters USING (empid)
    GROUP BY ALL
), returns AS (
    SELECT hire.date_of_hire,
           if(earlier.exit_date <= hire.date_of_hire, hire.date_of_hire - earlier.exit_date, NULL) AS away
    FROM hires AS hire
    ASOF LEFT JOIN hires AS earlier
        ON earlier.person_id = hire.person_id AND earlier.date_of_hire < hire.date_of_hire
)
SELECT year(date_of_hire)::INT AS hire_year, count(*) AS hires, count(away) AS rehires,
       100 * count(away) / count(*) AS rehire_pct, avg(away) AS avg_days_away
FROM returns
GROUP BY 1
