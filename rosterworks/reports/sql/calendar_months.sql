-- uses: spells
-- Every month from the first hire to the end of 2024.
SELECT first::DATE AS month_start, last_day(first) AS month_end, strftime(first, '%Y-%m') AS month
FROM (SELECT unnest(generate_series(date_trunc('month', min(date_of_hire)), DATE '2024-12-01',
                                    INTERVAL 1 MONTH)) AS first
      FROM spells)
