-- uses: cleaned_records
SELECT empid, department, attrition_flag, count(*) OVER stratum AS stratum_size,
       (stratum_size + 19) // 20 AS sample_size, stratum_size / sample_size AS weight
FROM cleaned_records
WINDOW stratum AS (PARTITION BY department, attrition_flag)
QUALIFY row_number() OVER (stratum ORDER BY md5('review:' || empid), empid) <= sample_size
