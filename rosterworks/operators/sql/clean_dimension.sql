-- uses: numbered_dimensions
SELECT label AS position_title, member_id AS position_id
FROM numbered_dimensions
WHERE dimension = 'position' AND published
