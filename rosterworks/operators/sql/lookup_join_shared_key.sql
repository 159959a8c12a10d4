-- uses: cleaned_records, numbered_dimension
SELECT empid, manager_name, manager_id
FROM cleaned_records JOIN numbered_dimension USING (manager_name)
