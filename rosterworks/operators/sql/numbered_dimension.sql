-- uses: numbered_dimensions
SELECT label AS manager_name, member_id AS manager_id
FROM numbered_dimensions
WHERE dimension = 'manager'
