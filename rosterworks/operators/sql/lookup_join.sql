-- uses: cleaned_records, numbered_dimensions
SELECT empid, position, label AS position_title, member_id AS position_id
FROM cleaned_records
JOIN numbered_dimensions ON dimension = 'position' AND label IS NOT DISTINCT FROM position
