-- uses: cleaned_values
SELECT * EXCLUDE (department, position, manager_name) FROM cleaned_values
