-- uses: raw_cells
SELECT column_name, count(*) - count(text) AS null_count,
       count(*) FILTER (regexp_full_match(text, ' *')) AS blank_count,
       count(*) FILTER (NOT regexp_full_match(text, ' *') AND (text LIKE ' %' OR text LIKE '% '))
           AS padded_count,
       count(DISTINCT text) AS distinct_count, max(length(text))::INT AS max_length,
       first(text ORDER BY copies DESC, text) AS top_value, max(copies) AS top_count
FROM (SELECT *, count(text) OVER (PARTITION BY column_name, text) AS copies FROM raw_cells)
GROUP BY column_name
