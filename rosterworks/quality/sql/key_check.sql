-- uses: numbered_records, hash_dimension
SELECT key_name, key_value, count(*) AS n_rows
FROM (SELECT unnest(['empid', 'id', 'employee_id']) AS key_name,
             unnest([empid, id::VARCHAR, employee_id]) AS key_value
      FROM numbered_records
      UNION ALL
      SELECT dimension || '_key', member_key FROM hash_dimension)
GROUP BY ALL
HAVING n_rows > 1 OR key_value IS NULL
