-- uses: cleaned_values
FROM cleaned_values WHERE racedesc <> 'Unknown'
