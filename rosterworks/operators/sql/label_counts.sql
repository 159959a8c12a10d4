-- uses: cleaned_records
-- The records per dimension and label.
SELECT dimension, label, count(*) AS n_rows
FROM (SELECT unnest(['department', 'manager', 'position', 'race']) AS dimension,
             unnest([department, manager_name, position, racedesc]) AS label
      FROM cleaned_records)
GROUP BY ALL
