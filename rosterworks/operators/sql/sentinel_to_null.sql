-- uses: cleaned_values
SELECT if(COLUMNS(*)::VARCHAR = 'Unknown', NULL, COLUMNS(*)) AS "\0" FROM cleaned_values
