-- uses: numbered_dimensions, reporting_fact, monthly_fact
WITH records AS (
    SELECT 'fact_hr_clean' AS dataset, to_json(reporting_fact) AS record FROM reporting_fact
    UNION ALL
    SELECT 'fact_attrition_monthly', to_json(monthly_fact) FROM monthly_fact
    UNION ALL
    SELECT 'dim_' || dimension || if(dimension = 'race', '', 's'),
           json_object(dimension || if(dimension = 'position', '_title', '_name'), label,
                       dimension || '_id', member_id)
    FROM numbered_dimensions
    WHERE published
), cells AS (
    SELECT dataset, unnest(json_keys(record)) AS column_name,
           generate_subscripts(json_keys(record), 1)::INT AS column_no,
           unnest(json_extract_string(record, '$.*')) AS cell
    FROM records
)
SELECT dataset, column_name, column_no, count(*) AS row_count, count(nullif(cell, '')) AS filled_cells
FROM cells
GROUP BY ALL
