-- uses: distinct_labels
SELECT *, (row_number() OVER (PARTITION BY dimension ORDER BY label NULLS LAST))::INT AS member_id,
       (label <> 'Unknown') IS TRUE AS published
FROM distinct_labels
