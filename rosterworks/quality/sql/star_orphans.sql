-- uses: reporting_fact, numbered_dimensions
WITH uses AS (
    SELECT dimension, member_id, count(*) AS n_rows
    FROM (SELECT unnest(['department', 'manager', 'position', 'race']) AS dimension,
                 unnest([department_id, manager_id, position_id, race_id]) AS member_id
          FROM reporting_fact)
    GROUP BY ALL
)
SELECT dimension, ifnull(sum(n_rows), 0)::BIGINT AS fact_rows,
       ifnull(sum(n_rows) FILTER (NOT published), 0)::BIGINT AS orphan_rows,
       count(n_rows) FILTER (NOT published) AS orphan_ids, count(*) FILTER (published) AS members,
       count(*) FILTER (published AND n_rows IS NULL) AS unused_members
FROM (SELECT unnest(['department', 'manager', 'position', 'race']) AS dimension)
LEFT JOIN numbered_dimensions USING (dimension)
LEFT JOIN uses USING (dimension, member_id)
GROUP BY dimension
